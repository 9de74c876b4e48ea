WITH dated AS (
  SELECT *, CAST(CASE WHEN regexp_full_match(played_at, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,9})?(Z|[+-]\d{2}:\d{2})')
    THEN try_cast(played_at AS TIMESTAMPTZ) END AS DATE) AS day FROM (
${dedupe_plays}
  )
),
genres AS (
  SELECT DISTINCT artist_id, primary_genre AS genre FROM (
${track_genre_attachment}
  ) WHERE source = 'recently_played' AND artist_id IS NOT NULL
),
p AS (SELECT dated.*, year(day) AS year, genre FROM dated LEFT JOIN genres USING (artist_id) WHERE day IS NOT NULL),
tracks AS (SELECT user_id, year, track_id AS top_track_id FROM p WHERE track_id IS NOT NULL GROUP BY user_id, year, track_id
  QUALIFY row_number() OVER (PARTITION BY user_id, year ORDER BY count(*) DESC, track_id) = 1),
artists AS (SELECT user_id, year, artist_id AS top_artist_id FROM p WHERE artist_id IS NOT NULL GROUP BY user_id, year, artist_id
  QUALIFY row_number() OVER (PARTITION BY user_id, year ORDER BY count(*) DESC, artist_id) = 1),
top_genres AS (SELECT user_id, year, genre AS top_genre FROM p WHERE genre IS NOT NULL GROUP BY user_id, year, genre
  QUALIFY row_number() OVER (PARTITION BY user_id, year ORDER BY count(*) DESC, genre) = 1),
days AS (SELECT user_id, year, day AS busiest_day FROM p GROUP BY user_id, year, day
  QUALIFY row_number() OVER (PARTITION BY user_id, year ORDER BY count(*) DESC, day) = 1),
news AS (SELECT user_id, year, count(*) AS new_artists FROM (
  SELECT user_id, artist_id, min(year) AS year FROM p WHERE artist_id IS NOT NULL GROUP BY ALL) GROUP BY ALL),
streaks AS (SELECT user_id, year, max(n) AS longest_streak FROM (
  SELECT user_id, year, count(*) AS n FROM (
    SELECT user_id, year, day - CAST(row_number() OVER (PARTITION BY user_id, year ORDER BY day) AS INTEGER) AS run
    FROM (SELECT DISTINCT user_id, year, day FROM p))
  GROUP BY user_id, year, run) GROUP BY ALL),
totals AS (SELECT user_id, year, count(*) AS plays, coalesce(sum(track_duration_ms), 0) / 60000 AS minutes,
  count(DISTINCT track_id) AS distinct_tracks, count(DISTINCT artist_id) AS distinct_artists FROM p GROUP BY ALL)
SELECT user_id, CAST(year AS INTEGER) AS year, plays, minutes, distinct_tracks, distinct_artists,
  coalesce(new_artists, 0) AS new_artists, top_track_id, top_artist_id, top_genre, busiest_day,
  CAST(longest_streak AS INTEGER) AS longest_streak
FROM totals LEFT JOIN tracks USING (user_id, year) LEFT JOIN artists USING (user_id, year)
  LEFT JOIN top_genres USING (user_id, year) LEFT JOIN news USING (user_id, year)
  JOIN days USING (user_id, year) JOIN streaks USING (user_id, year)
