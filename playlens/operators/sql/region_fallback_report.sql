SELECT source,
  CASE WHEN user_country IS NOT NULL THEN 'profile' WHEN available_markets[1] IS NOT NULL THEN 'market' ELSE 'none' END AS origin,
  count(*) AS rows, count(DISTINCT coalesce(user_country, available_markets[1])) AS regions
FROM listen_records GROUP BY 1, 2
