WITH sets AS (SELECT DISTINCT user_id, run_date, track_id AS item FROM listen_records WHERE source = 'top_tracks_medium_term' AND track_id IS NOT NULL),
days AS (SELECT user_id, run_date, lag(run_date) OVER (PARTITION BY user_id ORDER BY run_date) AS prev_run_date
  FROM (SELECT DISTINCT user_id, run_date FROM sets)),
cur AS (SELECT s.user_id, s.run_date, d.prev_run_date, s.item FROM sets s JOIN days d USING (user_id, run_date)),
prev AS (SELECT d.user_id, d.run_date, d.prev_run_date, s.item FROM days d JOIN sets s ON s.user_id = d.user_id AND s.run_date = d.prev_run_date)
SELECT d.user_id, d.run_date, d.prev_run_date,
  (SELECT count(*) FROM cur c WHERE c.user_id = d.user_id AND c.run_date = d.run_date) AS listed,
  CASE WHEN d.prev_run_date IS NOT NULL THEN (SELECT count(*) FROM cur c WHERE c.user_id = d.user_id AND c.run_date = d.run_date
      AND NOT EXISTS (SELECT 1 FROM prev p WHERE p.user_id = c.user_id AND p.run_date = c.run_date AND p.item = c.item)) END AS entered,
  CASE WHEN d.prev_run_date IS NOT NULL THEN (SELECT count(*) FROM prev p WHERE p.user_id = d.user_id AND p.run_date = d.run_date
      AND NOT EXISTS (SELECT 1 FROM cur c WHERE c.user_id = p.user_id AND c.run_date = p.run_date AND c.item = p.item)) END AS exited
FROM days d
