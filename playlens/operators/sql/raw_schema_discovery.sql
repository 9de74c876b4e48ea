WITH objs AS (SELECT json(line) AS j FROM landed_lines WHERE json_valid(line) AND json_type(json(line)) = 'OBJECT'),
kv AS (SELECT unnest(json_keys(j)) AS k, j FROM objs),
typed AS (SELECT k, json_type(j, '$."' || k || '"') AS t FROM kv),
mapped AS (SELECT k, CASE WHEN t IN ('BIGINT', 'UBIGINT', 'HUGEINT') THEN 'bigint' WHEN t = 'DOUBLE' THEN 'double'
    WHEN t = 'BOOLEAN' THEN 'boolean' WHEN t = 'ARRAY' THEN 'array<string>' WHEN t = 'NULL' THEN NULL ELSE 'string' END AS t FROM typed),
agg AS (SELECT k, count(*) AS lines_present, count(*) FILTER (WHERE t IS NULL) AS null_count, list(DISTINCT t) FILTER (WHERE t IS NOT NULL) AS ts FROM mapped GROUP BY k)
SELECT k AS column_name,
  CASE WHEN coalesce(len(ts), 0) = 0 THEN 'string' WHEN len(ts) = 1 THEN ts[1]
       WHEN len(ts) = 2 AND list_contains(ts, 'bigint') AND list_contains(ts, 'double') THEN 'double' ELSE 'string' END AS data_type,
  lines_present, null_count
FROM agg
