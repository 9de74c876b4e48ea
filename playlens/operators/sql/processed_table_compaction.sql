SELECT dt, source, nullif(region, '') AS region, count(*) AS row_count, CAST(1 AS INTEGER) AS files
FROM (${processed_rebuild}) GROUP BY ALL
