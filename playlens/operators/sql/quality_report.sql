WITH r AS (
  SELECT *, (CASE WHEN regexp_full_match(release_date, '\d{4}(-\d{2}(-\d{2})?)?') AND substr(release_date, 1, 4) <> '0000' THEN try_strptime(CASE length(release_date) WHEN 4 THEN release_date || '-01-01' WHEN 7 THEN release_date || '-01' ELSE release_date END, '%Y-%m-%d') END) AS _d,
    source IN ('recently_played', 'top_tracks_medium_term') AS _track,
    source IN ('top_artists_medium_term', 'followed_artists') AS _artist,
    row_number() OVER (PARTITION BY source, played_at, snapshot_ts, track_id, track_name, artist_name, artist_id, album_name, album_id, release_date, track_popularity, track_duration_ms, track_explicit, available_markets, user_country, user_followers, artist_popularity, artist_followers, artist_genres, user_id, run_date, lead_artist_name) AS _copy
  FROM listen_records)
SELECT source, count(*) AS total_rows,
  count(*) FILTER (WHERE (_track AND track_name IS NULL) OR (_artist AND artist_name IS NULL)) AS missing_name,
  count(*) FILTER (WHERE (CASE WHEN regexp_full_match(CASE WHEN source = 'recently_played' THEN played_at ELSE snapshot_ts END, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,9})?(Z|[+-]\d{2}:\d{2})') THEN try_cast(CASE WHEN source = 'recently_played' THEN played_at ELSE snapshot_ts END AS TIMESTAMPTZ) END) IS NULL) AS bad_event_time,
  count(*) FILTER (WHERE _track AND release_date IS NULL) AS missing_release_date,
  count(*) FILTER (WHERE _track AND release_date IS NOT NULL AND _d IS NULL) AS unparseable_release_date,
  count(*) FILTER (WHERE _track AND year(_d) < 1900) AS pre_1900_release,
  count(*) FILTER (WHERE _track AND year(_d) > 2024) AS future_release,
  count(*) FILTER (WHERE _copy > 1) AS duplicate_rows
FROM r GROUP BY source
