WITH enriched AS (
${enriched_records}
),
rows AS (SELECT DISTINCT * FROM enriched e WHERE source = 'top_tracks_medium_term'
  AND snapshot_ts = (SELECT max(snapshot_ts) FROM enriched x WHERE x.source = 'top_tracks_medium_term' AND x.user_id = e.user_id)),
ranked AS (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY track_popularity DESC NULLS LAST, track_id ASC NULLS LAST, track_name ASC NULLS LAST) AS rank FROM rows)
SELECT user_id, CAST(rank AS INTEGER) AS rank, track_name, artist_name, track_popularity, track_duration_minutes, popularity_tier, release_year, album_name
FROM ranked WHERE rank <= 50
