WITH songs AS (
  SELECT song_id, arg_min(title, source_file) AS title, arg_min(duration, source_file) AS duration,
         arg_min(artist_id, source_file) AS artist_id
  FROM song_records WHERE song_id IS NOT NULL GROUP BY song_id
), artists AS (
  SELECT artist_id, arg_min(artist_name, source_file) AS name
  FROM song_records WHERE artist_id IS NOT NULL GROUP BY artist_id
), lookup AS (
  SELECT s.title, s.duration, a.name, min(s.song_id) AS song_id,
         arg_min(s.artist_id, s.song_id) AS artist_id
  FROM songs s JOIN artists a ON s.artist_id = a.artist_id
  GROUP BY s.title, s.duration, a.name
)
SELECT CAST(row_number() OVER (ORDER BY p.ts, p.sessionId, p.itemInSession,
            TRY_CAST(p.userId AS INTEGER) NULLS FIRST, p.level NULLS FIRST, l.song_id NULLS FIRST,
            l.artist_id NULLS FIRST, p.location NULLS FIRST, p.userAgent NULLS FIRST) AS BIGINT) AS songplay_id,
       make_timestamp(p.ts * 1000) AS start_time, TRY_CAST(p.userId AS INTEGER) AS user_id, p.level,
       l.song_id, l.artist_id, p.sessionId AS session_id, p.location, p.userAgent AS user_agent
FROM play_log p
LEFT JOIN lookup l ON p.song = l.title AND p.length = l.duration AND p.artist = l.name
WHERE p.page = 'NextSong'
