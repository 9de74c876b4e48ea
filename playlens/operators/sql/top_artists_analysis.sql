WITH enriched AS (
${enriched_records}
)
SELECT artist_name, artist_popularity, artist_followers, primary_genre, genre_count, region, snapshot_ts AS analysis_date
FROM enriched WHERE source IN ('top_artists', 'top_artists_medium_term') AND artist_name IS NOT NULL AND artist_popularity IS NOT NULL
ORDER BY artist_popularity DESC
