WITH RECURSIVE played AS (SELECT * FROM (${dedupe_plays}) WHERE track_id IS NOT NULL),
tracks AS (SELECT track_id, max(artist_id) AS artist_id, max(track_name) AS track_name, max(track_duration_ms) AS ms,
  nfc_normalize(lower(trim(regexp_replace(max(track_name), '\s+', ' ', 'g')))) AS title FROM played GROUP BY track_id),
alike AS (SELECT a.track_id AS a, b.track_id AS b FROM tracks a JOIN tracks b
  ON a.artist_id = b.artist_id AND a.title = b.title AND abs(a.ms - b.ms) <= 2000),
reached AS (SELECT track_id AS a, track_id AS b FROM tracks UNION SELECT r.a, l.b FROM reached r JOIN alike l ON r.b = l.a),
songs AS (SELECT a AS track_id, min(b) AS song_id FROM reached GROUP BY a)
SELECT s.song_id, any_value(t.artist_id) AS artist_id, any_value(t.track_name) AS track_name,
  count(DISTINCT p.track_id) AS tracks, count(DISTINCT p.album_id) AS albums, count(*) AS plays,
  count(DISTINCT p.user_id) AS listeners
FROM played p JOIN songs s USING (track_id) JOIN tracks t ON t.track_id = s.song_id GROUP BY s.song_id
