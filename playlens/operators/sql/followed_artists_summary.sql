WITH enriched AS (
${enriched_records}
)
SELECT artist_name, artist_popularity, artist_followers, primary_genre, genre_count, region, snapshot_ts AS follow_date
FROM enriched WHERE source = 'followed_artists' AND artist_name IS NOT NULL
ORDER BY artist_popularity DESC NULLS LAST
