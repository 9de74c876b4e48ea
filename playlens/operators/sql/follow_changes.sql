WITH sets AS (SELECT DISTINCT user_id, run_date, artist_id AS item FROM listen_records WHERE source = 'followed_artists' AND artist_id IS NOT NULL),
days AS (SELECT user_id, run_date, lag(run_date) OVER (PARTITION BY user_id ORDER BY run_date) AS prev_run_date
  FROM (SELECT DISTINCT user_id, run_date FROM sets)),
cur AS (SELECT s.user_id, s.run_date, d.prev_run_date, s.item FROM sets s JOIN days d USING (user_id, run_date)),
prev AS (SELECT d.user_id, d.run_date, d.prev_run_date, s.item FROM days d JOIN sets s ON s.user_id = d.user_id AND s.run_date = d.prev_run_date)
SELECT user_id, run_date, prev_run_date, item AS artist_id, 'followed' AS change FROM cur
WHERE prev_run_date IS NOT NULL AND NOT EXISTS (SELECT 1 FROM prev p WHERE p.user_id = cur.user_id AND p.run_date = cur.run_date AND p.item = cur.item)
UNION ALL
SELECT user_id, run_date, prev_run_date, item, 'unfollowed' FROM prev
WHERE NOT EXISTS (SELECT 1 FROM cur c WHERE c.user_id = prev.user_id AND c.run_date = prev.run_date AND c.item = prev.item)
