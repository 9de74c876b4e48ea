WITH resp AS (SELECT DISTINCT user_id, run_ts, endpoint, page_no, status, body FROM api_responses),
clean AS (SELECT *, coalesce(status = 200 AND json_valid(body), false) AS ok FROM resp),
fetchs AS (SELECT DISTINCT user_id, run_ts FROM api_responses),
prof AS (SELECT user_id, run_ts, max(json_extract_string(body, '$.country')) AS c,
    max(CAST(json_extract(body, '$.followers.total') AS BIGINT)) AS f
  FROM clean WHERE endpoint = '/me' AND ok GROUP BY 1, 2),
profiles AS (SELECT fetchs.user_id, fetchs.run_ts, prof.c AS user_country, prof.f AS user_followers,
    prof.user_id IS NOT NULL AS profile_ok FROM fetchs LEFT JOIN prof USING (user_id, run_ts))
SELECT 'user_profile' AS source, CAST(NULL AS VARCHAR) AS played_at, strftime(run_ts, '%Y-%m-%dT%H:%M:%SZ') AS snapshot_ts, CAST(NULL AS VARCHAR) AS track_id,
  CAST(NULL AS VARCHAR) AS track_name, CAST(NULL AS VARCHAR) AS artist_name, CAST(NULL AS VARCHAR) AS artist_id,
  CAST(NULL AS VARCHAR) AS album_name, CAST(NULL AS VARCHAR) AS album_id, CAST(NULL AS VARCHAR) AS release_date,
  CAST(NULL AS BIGINT) AS track_popularity, CAST(NULL AS BIGINT) AS track_duration_ms, CAST(NULL AS BOOLEAN) AS track_explicit,
  CAST(NULL AS VARCHAR[]) AS available_markets, user_country, user_followers, CAST(NULL AS BIGINT) AS artist_popularity,
  CAST(NULL AS BIGINT) AS artist_followers, CAST(NULL AS VARCHAR[]) AS artist_genres, user_id, CAST(run_ts AS DATE) AS run_date,
  CAST(NULL AS VARCHAR) AS lead_artist_name
FROM profiles
