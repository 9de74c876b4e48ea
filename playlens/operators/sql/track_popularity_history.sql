SELECT track_id, min(run_date) AS first_seen, max(run_date) AS last_seen, min(track_popularity) AS min_popularity,
  max(track_popularity) AS max_popularity, count(DISTINCT user_id) AS listeners
FROM listen_records WHERE source IN ('recently_played', 'top_tracks_medium_term') AND track_id IS NOT NULL
GROUP BY track_id
