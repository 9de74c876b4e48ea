WITH enriched AS (
  SELECT source, played_at, snapshot_ts, track_id, track_name, artist_name, artist_id, album_name, album_id, release_date, track_popularity, track_duration_ms, track_explicit, user_country, user_followers, artist_popularity, artist_followers, artist_genres, user_id, run_date, lead_artist_name,
    CAST((CASE WHEN regexp_full_match(coalesce(played_at, snapshot_ts), '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,9})?(Z|[+-]\d{2}:\d{2})') THEN try_cast(coalesce(played_at, snapshot_ts) AS TIMESTAMPTZ) END) AS DATE) AS dt,
    coalesce(user_country, available_markets[1]) AS region,
    track_duration_ms / 60000.0 AS track_duration_minutes,
    CAST(CASE WHEN year((CASE WHEN regexp_full_match(release_date, '\d{4}(-\d{2}(-\d{2})?)?') AND substr(release_date, 1, 4) <> '0000' THEN try_strptime(CASE length(release_date) WHEN 4 THEN release_date || '-01-01' WHEN 7 THEN release_date || '-01' ELSE release_date END, '%Y-%m-%d') END)) BETWEEN 1900 AND 2024 THEN year((CASE WHEN regexp_full_match(release_date, '\d{4}(-\d{2}(-\d{2})?)?') AND substr(release_date, 1, 4) <> '0000' THEN try_strptime(CASE length(release_date) WHEN 4 THEN release_date || '-01-01' WHEN 7 THEN release_date || '-01' ELSE release_date END, '%Y-%m-%d') END)) END AS INTEGER) AS release_year,
    track_explicit AS is_explicit,
    CASE WHEN track_popularity >= 80 THEN 'High' WHEN track_popularity >= 60 THEN 'Medium'
         WHEN track_popularity >= 40 THEN 'Low' ELSE 'Unknown' END AS popularity_tier,
    artist_genres[1] AS primary_genre,
    CAST(coalesce(len(artist_genres), -1) AS INTEGER) AS genre_count
  FROM listen_records
)
SELECT source, played_at, snapshot_ts, track_id, track_name, artist_name, artist_id, album_name, album_id, release_date, track_popularity, track_duration_ms, track_explicit, user_country, user_followers, artist_popularity, artist_followers, artist_genres, user_id, run_date, lead_artist_name, dt, region, track_duration_minutes, release_year, is_explicit, popularity_tier, primary_genre, genre_count FROM enriched
