WITH enriched AS (
${enriched_records}
)
SELECT dt, track_name, artist_name, track_popularity, track_duration_minutes, popularity_tier, is_explicit, region, album_name, release_year, played_at FROM enriched
WHERE track_name IS NOT NULL AND artist_name IS NOT NULL AND release_year IS NOT NULL
ORDER BY dt DESC NULLS LAST, played_at DESC NULLS LAST
