WITH points AS (
  SELECT 'duration' AS chart, track_id AS id, track_popularity AS popularity, track_duration_ms AS size, source, user_id,
    CASE WHEN regexp_full_match(coalesce(played_at, snapshot_ts), '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,9})?(Z|[+-]\d{2}:\d{2})')
    THEN try_cast(coalesce(played_at, snapshot_ts) AS TIMESTAMPTZ) END AS instant
  FROM listen_records WHERE source IN ('recently_played', 'top_tracks_medium_term') AND track_id IS NOT NULL
  UNION ALL
  SELECT 'followers', artist_id, artist_popularity, artist_followers, source, user_id,
    CASE WHEN regexp_full_match(coalesce(played_at, snapshot_ts), '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,9})?(Z|[+-]\d{2}:\d{2})')
    THEN try_cast(coalesce(played_at, snapshot_ts) AS TIMESTAMPTZ) END
  FROM listen_records WHERE source IN ('top_artists_medium_term', 'followed_artists') AND artist_id IS NOT NULL
),
latest AS (
  SELECT * FROM points
  QUALIFY row_number() OVER (PARTITION BY chart, id ORDER BY instant DESC NULLS LAST, source DESC, user_id DESC,
    popularity DESC NULLS LAST, size DESC NULLS LAST) = 1
)
SELECT chart,
  CASE chart WHEN 'duration' THEN CAST(floor(size / 60000) AS BIGINT)
    ELSE CAST('1' || repeat('0', length(CAST(size AS VARCHAR)) - 1) AS BIGINT) END AS x_from,
  CAST(floor(popularity / 10) * 10 AS INTEGER) AS popularity_from, count(*) AS points
FROM latest WHERE popularity IS NOT NULL AND size IS NOT NULL AND (chart = 'duration' OR size >= 1)
GROUP BY ALL
