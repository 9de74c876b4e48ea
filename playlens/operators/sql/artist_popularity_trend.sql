SELECT artist_id, run_date, min(artist_popularity) AS min_popularity, max(artist_popularity) AS max_popularity,
  max(artist_followers) AS max_followers, count(*) AS snapshot_rows
FROM listen_records WHERE source IN ('top_artists_medium_term', 'followed_artists') AND artist_id IS NOT NULL
GROUP BY artist_id, run_date
