WITH days AS (
  SELECT user_id, run_date, arg_max(user_country, (user_followers, user_country)) AS user_country, max(user_followers) AS user_followers
  FROM listen_records WHERE user_followers IS NOT NULL GROUP BY user_id, run_date),
m AS (SELECT *, CASE WHEN lag(run_date) OVER w IS NULL OR lag(user_country) OVER w IS DISTINCT FROM user_country THEN 1 ELSE 0 END AS chg
  FROM days WINDOW w AS (PARTITION BY user_id ORDER BY run_date)),
v AS (SELECT *, sum(chg) OVER (PARTITION BY user_id ORDER BY run_date ROWS UNBOUNDED PRECEDING) AS ver FROM m),
g AS (SELECT user_id, ver, any_value(user_country) AS user_country, min(run_date) AS valid_from,
  arg_min(user_followers, run_date) AS followers_first, arg_max(user_followers, run_date) AS followers_last FROM v GROUP BY user_id, ver)
SELECT user_id, user_country, valid_from, lead(valid_from) OVER (PARTITION BY user_id ORDER BY valid_from) AS valid_to,
  lead(valid_from) OVER (PARTITION BY user_id ORDER BY valid_from) IS NULL AS is_current, followers_first, followers_last
FROM g
