WITH enriched AS (
${enriched_records}
)
SELECT popularity_tier, count(*) AS track_count, CASE WHEN count(track_popularity) > 0 THEN CAST((CAST(sum(track_popularity) AS HUGEINT) * 200 + count(track_popularity) * 1) // (count(track_popularity) * 1 * 2) AS DOUBLE) / 100.0 END AS avg_popularity,
  CASE WHEN count(track_duration_ms) > 0 THEN CAST((CAST(sum(track_duration_ms) AS HUGEINT) * 200 + count(track_duration_ms) * 60000) // (count(track_duration_ms) * 60000 * 2) AS DOUBLE) / 100.0 END AS avg_duration, count(*) FILTER (WHERE is_explicit) AS explicit_count, region
FROM enriched WHERE track_name IS NOT NULL AND release_year IS NOT NULL
GROUP BY popularity_tier, region ORDER BY popularity_tier
