WITH enriched AS (
${enriched_records}
),
rows AS (SELECT DISTINCT * FROM enriched e WHERE source = 'top_artists_medium_term'
  AND snapshot_ts = (SELECT max(snapshot_ts) FROM enriched x WHERE x.source = 'top_artists_medium_term' AND x.user_id = e.user_id)),
ranked AS (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY artist_popularity DESC NULLS LAST, artist_id ASC NULLS LAST, artist_name ASC NULLS LAST) AS rank FROM rows)
SELECT user_id, CAST(rank AS INTEGER) AS rank, artist_name, artist_popularity, artist_followers, primary_genre, coalesce(primary_genre, 'Unknown') AS genre_clean
FROM ranked WHERE rank <= 50
