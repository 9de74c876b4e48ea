WITH dated AS (
  SELECT *, CAST(CASE WHEN regexp_full_match(played_at, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,9})?(Z|[+-]\d{2}:\d{2})')
    THEN try_cast(played_at AS TIMESTAMPTZ) END AS DATE) AS day FROM (
${dedupe_plays}
  )
),
p AS (
  SELECT *, 'day' AS period, day AS period_start FROM dated WHERE day IS NOT NULL
  UNION ALL SELECT *, 'month', CAST(date_trunc('month', day) AS DATE) FROM dated WHERE day IS NOT NULL
  UNION ALL SELECT *, 'year', CAST(date_trunc('year', day) AS DATE) FROM dated WHERE day IS NOT NULL
),
firsts AS (
  SELECT period, period_start, user_id, count(*) AS new_artists FROM (
    SELECT period, user_id, artist_id, min(period_start) AS period_start FROM p WHERE artist_id IS NOT NULL GROUP BY ALL)
  GROUP BY ALL
),
sets AS (
  SELECT period, period_start, user_id, coalesce(list(DISTINCT artist_id) FILTER (WHERE artist_id IS NOT NULL), []) AS now
  FROM p GROUP BY ALL
),
steps AS (SELECT *, lag(now) OVER (PARTITION BY period, user_id ORDER BY period_start) AS before FROM sets),
taste AS (
  SELECT period, period_start, avg(coalesce(new_artists, 0)) AS avg_new_artists,
    avg(CASE WHEN before IS NOT NULL AND len(now) + len(before) > 0
      THEN len(list_intersect(now, before)) / len(list_distinct(list_concat(now, before))) END) AS avg_overlap
  FROM steps LEFT JOIN firsts USING (period, period_start, user_id) GROUP BY ALL
),
volume AS (
  SELECT period, period_start, count(*) AS plays, count(DISTINCT user_id) AS listeners,
    count(*) FILTER (WHERE track_popularity >= 60) / nullif(count(track_popularity), 0) AS mainstream_share,
    quantile_cont(track_popularity, 0.25) AS p25, quantile_cont(track_popularity, 0.5) AS p50,
    quantile_cont(track_popularity, 0.75) AS p75
  FROM p GROUP BY ALL
)
SELECT period, period_start, plays, listeners, mainstream_share, p25, p50, p75, avg_new_artists, avg_overlap
FROM volume JOIN taste USING (period, period_start)
