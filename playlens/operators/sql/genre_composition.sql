WITH enriched AS (
${enriched_records}
),
latest AS (
  SELECT artist_id, primary_genre FROM (
    SELECT *, row_number() OVER (PARTITION BY artist_id ORDER BY (CASE WHEN regexp_full_match(coalesce(played_at, snapshot_ts), '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,9})?(Z|[+-]\d{2}:\d{2})') THEN try_cast(coalesce(played_at, snapshot_ts) AS TIMESTAMPTZ) END) DESC NULLS LAST, source DESC NULLS LAST, user_id DESC NULLS LAST, run_date DESC NULLS LAST, primary_genre DESC NULLS LAST) AS _rn FROM enriched WHERE source IN ('top_artists_medium_term', 'followed_artists') AND artist_id IS NOT NULL)
  WHERE _rn = 1),
per AS (SELECT coalesce(primary_genre, 'Unknown') AS genre, count(DISTINCT artist_id) AS artists FROM latest GROUP BY 1)
SELECT genre, artists, artists / (SELECT sum(artists) FROM per) AS share FROM per
