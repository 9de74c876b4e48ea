WITH enriched AS (
${enriched_records}
),
genres AS (
  SELECT artist_id, arg_max(artist_genres, (snapshot_ts, source, user_id, artist_genres)) AS _genres
  FROM enriched
  WHERE source IN ('top_artists_medium_term', 'followed_artists') AND artist_id IS NOT NULL AND artist_genres IS NOT NULL
  GROUP BY artist_id
),
attached AS (
  SELECT source, played_at, snapshot_ts, track_id, track_name, artist_name, e.artist_id, album_name, album_id, release_date, track_popularity, track_duration_ms, track_explicit, user_country, user_followers, artist_popularity, artist_followers, user_id, run_date, lead_artist_name, dt, region, track_duration_minutes, release_year, is_explicit, popularity_tier,
    CASE WHEN e.source IN ('recently_played', 'top_tracks_medium_term') THEN g._genres ELSE e.artist_genres END AS artist_genres,
    CASE WHEN e.source IN ('recently_played', 'top_tracks_medium_term') THEN g._genres[1] ELSE e.primary_genre END AS primary_genre,
    CASE WHEN e.source IN ('recently_played', 'top_tracks_medium_term') THEN CAST(coalesce(len(g._genres), -1) AS INTEGER) ELSE e.genre_count END AS genre_count
  FROM enriched e LEFT JOIN genres g ON e.artist_id = g.artist_id
)
SELECT primary_genre, release_year, count(*) AS track_count, CASE WHEN count(track_popularity) > 0 THEN CAST((CAST(sum(track_popularity) AS HUGEINT) * 200 + count(track_popularity) * 1) // (count(track_popularity) * 1 * 2) AS DOUBLE) / 100.0 END AS avg_popularity, region
FROM attached WHERE primary_genre IS NOT NULL AND release_year IS NOT NULL
GROUP BY primary_genre, release_year, region HAVING count(*) >= 1
ORDER BY release_year DESC, track_count DESC
