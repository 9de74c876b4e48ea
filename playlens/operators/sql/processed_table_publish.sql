SELECT source, count(*) AS row_count, count(DISTINCT dt) AS days,
  count(DISTINCT region) FILTER (WHERE region <> '') AS regions, min(dt) AS first_dt, max(dt) AS last_dt
FROM (
${enriched_records}
) GROUP BY source
