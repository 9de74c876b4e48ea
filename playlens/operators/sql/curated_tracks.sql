WITH enriched AS (
${enriched_records}
)
SELECT dt, track_name, artist_name, album_name, track_popularity, track_duration_minutes, popularity_tier, is_explicit, region, release_year, primary_genre, genre_count, played_at, source FROM enriched
WHERE track_name IS NOT NULL AND artist_name IS NOT NULL AND release_year IS NOT NULL
