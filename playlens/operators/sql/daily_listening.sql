WITH enriched AS (
${enriched_records}
),
rows AS (SELECT *, CASE WHEN release_year >= 2020 THEN '2020s' WHEN release_year >= 2010 THEN '2010s'
         WHEN release_year >= 2000 THEN '2000s' WHEN release_year >= 1990 THEN '1990s'
         WHEN release_year >= 1980 THEN '1980s' ELSE 'Pre-1980s' END AS release_decade FROM enriched WHERE release_year IS NOT NULL)
SELECT dt, count(*) AS total_tracks,
    count(DISTINCT track_name) AS unique_tracks,
    count(DISTINCT artist_name) AS unique_artists,
    CASE WHEN count(track_popularity) > 0 THEN CAST((CAST(sum(track_popularity) AS HUGEINT) * 200 + count(track_popularity) * 1) // (count(track_popularity) * 1 * 2) AS DOUBLE) / 100.0 END AS avg_popularity,
    CASE WHEN count(track_duration_ms) > 0 THEN CAST((CAST(sum(track_duration_ms) AS HUGEINT) * 200 + count(track_duration_ms) * 60000) // (count(track_duration_ms) * 60000 * 2) AS DOUBLE) / 100.0 END AS avg_duration,
    count(*) FILTER (WHERE is_explicit) AS explicit_count,
    count(*) FILTER (WHERE popularity_tier = 'High') AS high_pop_tracks,
    count(*) FILTER (WHERE popularity_tier = 'Medium') AS medium_pop_tracks,
    count(*) FILTER (WHERE popularity_tier = 'Low') AS low_pop_tracks, region, release_decade
FROM rows GROUP BY dt, region, release_decade ORDER BY dt DESC NULLS LAST
