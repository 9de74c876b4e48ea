WITH enriched AS (
${enriched_records}
),
per AS (SELECT release_year, count(DISTINCT track_id) AS tracks FROM enriched
  WHERE source = 'top_tracks_medium_term' AND release_year IS NOT NULL AND track_id IS NOT NULL GROUP BY release_year)
SELECT release_year, tracks, tracks / (SELECT sum(tracks) FROM per) AS share FROM per
