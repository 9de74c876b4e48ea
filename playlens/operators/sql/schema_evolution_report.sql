WITH c AS (SELECT DISTINCT crawl_id, column_name, data_type FROM crawled_columns WHERE NOT coalesce(partition_key, false)),
ids AS (SELECT DISTINCT crawl_id FROM c WHERE crawl_id > (SELECT min(crawl_id) FROM c)),
pairs AS (
  SELECT ids.crawl_id, n.column_name, o.data_type AS old_type, n.data_type AS new_type FROM ids
    JOIN c n ON n.crawl_id = ids.crawl_id LEFT JOIN c o ON o.crawl_id = ids.crawl_id - 1 AND o.column_name = n.column_name
  UNION ALL
  SELECT ids.crawl_id, o.column_name, o.data_type, NULL FROM ids JOIN c o ON o.crawl_id = ids.crawl_id - 1
    WHERE NOT EXISTS (SELECT 1 FROM c n WHERE n.crawl_id = ids.crawl_id AND n.column_name = o.column_name))
SELECT CAST(crawl_id AS INTEGER) AS crawl_id, column_name,
  CASE WHEN old_type IS NULL THEN 'added' WHEN new_type IS NULL THEN 'deprecated' ELSE 'retyped' END AS change, old_type, new_type
FROM pairs WHERE old_type IS NULL OR new_type IS NULL OR old_type <> new_type
