WITH enriched AS (
${enriched_records}
)
SELECT dt, source, region, count(*) AS rows FROM enriched GROUP BY dt, source, region
