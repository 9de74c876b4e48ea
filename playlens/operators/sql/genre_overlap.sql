WITH ranked AS (
  SELECT artist_id, artist_genres,
    rank() OVER (PARTITION BY artist_id ORDER BY CASE WHEN regexp_full_match(coalesce(played_at, snapshot_ts), '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,9})?(Z|[+-]\d{2}:\d{2})')
    THEN try_cast(coalesce(played_at, snapshot_ts) AS TIMESTAMPTZ) END DESC NULLS LAST, source DESC, user_id DESC) AS place
  FROM listen_records WHERE source IN ('top_artists_medium_term', 'followed_artists') AND artist_id IS NOT NULL
),
listed AS (
  SELECT DISTINCT artist_id, genre FROM (SELECT artist_id, unnest(artist_genres) AS genre FROM ranked WHERE place = 1)
  WHERE genre IS NOT NULL
),
genres AS (
  SELECT * FROM listed
  UNION ALL SELECT DISTINCT artist_id, 'Unknown' FROM ranked WHERE artist_id NOT IN (SELECT artist_id FROM listed)
),
sizes AS (SELECT genre, count(*) AS n FROM genres GROUP BY genre),
pairs AS (
  SELECT a.genre AS genre_a, b.genre AS genre_b, count(*) AS artists
  FROM genres a JOIN genres b ON a.artist_id = b.artist_id AND a.genre <= b.genre GROUP BY ALL
)
SELECT genre_a, genre_b, artists, artists / (SELECT count(DISTINCT artist_id) FROM genres) AS share,
  artists / (a.n + b.n - artists) AS overlap
FROM pairs JOIN sizes a ON a.genre = genre_a JOIN sizes b ON b.genre = genre_b
