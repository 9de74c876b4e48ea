WITH resp AS (SELECT DISTINCT user_id, run_ts, endpoint, page_no, status, body FROM api_responses),
clean AS (SELECT *, coalesce(status = 200 AND json_valid(body), false) AS ok FROM resp),
fetchs AS (SELECT DISTINCT user_id, run_ts FROM api_responses),
prof AS (SELECT user_id, run_ts, max(json_extract_string(body, '$.country')) AS c,
    max(CAST(json_extract(body, '$.followers.total') AS BIGINT)) AS f
  FROM clean WHERE endpoint = '/me' AND ok GROUP BY 1, 2),
profiles AS (SELECT fetchs.user_id, fetchs.run_ts, prof.c AS user_country, prof.f AS user_followers,
    prof.user_id IS NOT NULL AS profile_ok FROM fetchs LEFT JOIN prof USING (user_id, run_ts))
SELECT user_id, run_ts, user_country, user_followers, profile_ok FROM profiles
