WITH enriched AS (
${enriched_records}
),
latest AS (
  SELECT track_id, track_name, track_duration_minutes, track_popularity, popularity_tier FROM (
    SELECT *, row_number() OVER (PARTITION BY track_id ORDER BY (CASE WHEN regexp_full_match(coalesce(played_at, snapshot_ts), '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,9})?(Z|[+-]\d{2}:\d{2})') THEN try_cast(coalesce(played_at, snapshot_ts) AS TIMESTAMPTZ) END) DESC NULLS LAST, source DESC NULLS LAST, user_id DESC NULLS LAST, run_date DESC NULLS LAST, track_name DESC NULLS LAST, track_duration_minutes DESC NULLS LAST, track_popularity DESC NULLS LAST, popularity_tier DESC NULLS LAST) AS _rn FROM enriched WHERE source IN ('recently_played', 'top_tracks_medium_term') AND track_id IS NOT NULL)
  WHERE _rn = 1)
SELECT track_id, track_name, track_duration_minutes, track_popularity, popularity_tier FROM latest
