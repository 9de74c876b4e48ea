WITH resp AS (SELECT DISTINCT user_id, run_ts, endpoint, page_no, status, body FROM api_responses),
clean AS (SELECT *, coalesce(status = 200 AND json_valid(body), false) AS ok FROM resp),
fetchs AS (SELECT DISTINCT user_id, run_ts FROM api_responses),
prof AS (SELECT user_id, run_ts, max(json_extract_string(body, '$.country')) AS c,
    max(CAST(json_extract(body, '$.followers.total') AS BIGINT)) AS f
  FROM clean WHERE endpoint = '/me' AND ok GROUP BY 1, 2),
profiles AS (SELECT fetchs.user_id, fetchs.run_ts, prof.c AS user_country, prof.f AS user_followers,
    prof.user_id IS NOT NULL AS profile_ok FROM fetchs LEFT JOIN prof USING (user_id, run_ts)),
fpages AS (SELECT user_id, run_ts, page_no, ok, CASE WHEN ok THEN body END AS body FROM clean WHERE endpoint = '/me/following'),
fp2 AS (SELECT *, coalesce(ok AND nullif(regexp_extract(json_extract_string(body, '$.artists.next'), 'after=([^&]*)', 1), '') IS NOT NULL, false) AS cont FROM fpages),
fp3 AS (SELECT *, coalesce(sum(CASE WHEN cont THEN 1 ELSE 0 END) OVER (PARTITION BY user_id, run_ts ORDER BY page_no
    ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS cb FROM fp2),
kept AS (SELECT * FROM fp3 WHERE page_no BETWEEN 1 AND 3 AND cb = page_no - 1),
okf AS (SELECT user_id, run_ts FROM kept GROUP BY 1, 2 HAVING bool_and(ok)),
farr AS (SELECT user_id, run_ts, page_no, CAST(json_extract(body, '$.artists.items') AS JSON[]) AS arr FROM kept JOIN okf USING (user_id, run_ts)),
fex AS (SELECT user_id, run_ts, page_no, unnest(arr) AS a, generate_subscripts(arr, 1) AS i FROM farr),
chain AS (SELECT user_id, run_ts, page_no,
    CAST(row_number() OVER (PARTITION BY user_id, run_ts ORDER BY page_no, i) AS INTEGER) AS position,
    json_extract_string(a, '$.id') AS artist_id, json_extract_string(a, '$.name') AS artist_name,
    CAST(json_extract(a, '$.popularity') AS BIGINT) AS artist_popularity,
    CAST(json_extract(a, '$.followers.total') AS BIGINT) AS artist_followers,
    coalesce(CAST(json_extract(a, '$.genres') AS VARCHAR[]), []) AS artist_genres
  FROM fex WHERE i <= 50)
SELECT * FROM chain
