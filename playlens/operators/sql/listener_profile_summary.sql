WITH days AS (
  SELECT user_id, run_date, max(snapshot_ts) AS profile_date,
    arg_max(user_country, (user_followers, user_country)) FILTER (WHERE user_followers IS NOT NULL) AS user_country,
    max(user_followers) AS user_followers
  FROM listen_records GROUP BY user_id, run_date
)
SELECT user_id, arg_max(user_followers, run_date) AS user_followers, arg_max(user_country, run_date) AS user_country,
  arg_max(profile_date, run_date) AS profile_date
FROM days WHERE user_followers IS NOT NULL GROUP BY user_id
