WITH plays AS (SELECT user_id, month, artist_id, max(plays) AS plays FROM panel_artist_plays GROUP BY ALL),
at_the_time AS (SELECT p.*, coalesce((SELECT coalesce(g.artist_genres[1], 'Unknown') FROM panel_artist_genres g
    WHERE g.artist_id = p.artist_id AND g.artist_genres IS NOT NULL AND g.listed_on <= p.month
    ORDER BY g.listed_on DESC LIMIT 1), 'Unknown') AS genre FROM plays p)
SELECT month, genre, CAST(sum(plays) AS BIGINT) AS plays, count(DISTINCT user_id) AS listeners,
  count(DISTINCT artist_id) AS artists,
  CAST(sum(plays) AS DOUBLE) / nullif(sum(sum(plays)) OVER (PARTITION BY month), 0) AS share
FROM at_the_time GROUP BY month, genre
