WITH keyed AS (
  SELECT user_id, run_date, track_id, (CASE WHEN regexp_full_match(played_at, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,9})?(Z|[+-]\d{2}:\d{2})') THEN try_cast(played_at AS TIMESTAMPTZ) END) AS _inst, played_at FROM listen_records WHERE source = 'recently_played'),
k AS (SELECT DISTINCT user_id, run_date, track_id, _inst, CASE WHEN _inst IS NULL THEN played_at END AS _text FROM keyed),
f AS (SELECT *, min(run_date) OVER (PARTITION BY user_id, track_id, _inst, _text) AS first_run FROM k)
SELECT user_id, run_date, count(*) AS delivered, count(*) FILTER (WHERE first_run = run_date) AS new_plays,
  count(*) - count(*) FILTER (WHERE first_run = run_date) AS redelivered,
  count(*) >= 50 AND count(*) FILTER (WHERE first_run = run_date) = count(*) AS saturated
FROM f GROUP BY user_id, run_date
