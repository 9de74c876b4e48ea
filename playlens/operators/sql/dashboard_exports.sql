WITH enriched AS (
${enriched_records}
),
la AS (SELECT DISTINCT * FROM enriched e WHERE source = 'top_artists_medium_term'
  AND snapshot_ts = (SELECT max(snapshot_ts) FROM enriched x WHERE x.source = 'top_artists_medium_term' AND x.user_id = e.user_id)),
lt AS (SELECT DISTINCT * FROM enriched e WHERE source = 'top_tracks_medium_term'
  AND snapshot_ts = (SELECT max(snapshot_ts) FROM enriched x WHERE x.source = 'top_tracks_medium_term' AND x.user_id = e.user_id))
SELECT 'listening_patterns' AS export_name, count(*) AS rows FROM enriched
  WHERE track_name IS NOT NULL AND artist_name IS NOT NULL AND release_year IS NOT NULL
UNION ALL SELECT 'listening_summary', count(*) FROM (SELECT DISTINCT dt, region FROM enriched WHERE release_year IS NOT NULL)
UNION ALL SELECT 'latest_top_artists', count(*) FROM (SELECT *, row_number() OVER (PARTITION BY user_id) AS rn FROM la) WHERE rn <= 50
UNION ALL SELECT 'latest_top_tracks', count(*) FROM (SELECT *, row_number() OVER (PARTITION BY user_id) AS rn FROM lt) WHERE rn <= 50
