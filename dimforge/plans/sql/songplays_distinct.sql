WITH d AS (
  SELECT DISTINCT date_trunc('second', make_timestamp(p.ts * 1000)) AS start_time,
         TRY_CAST(p.userId AS INTEGER) AS user_id, p.level, s.song_id, s.artist_id,
         p.sessionId AS session_id, p.location, p.userAgent AS user_agent
  FROM play_log p JOIN song_records s ON p.song = s.title AND p.artist = s.artist_name
  WHERE p.page = 'NextSong'
)
SELECT CAST(row_number() OVER (ORDER BY start_time NULLS FIRST, session_id NULLS FIRST,
            user_id NULLS FIRST, song_id NULLS FIRST, artist_id NULLS FIRST,
            level NULLS FIRST, location NULLS FIRST, user_agent NULLS FIRST) - 1 AS BIGINT) AS songplay_id,
       start_time, user_id, level, song_id, artist_id, session_id, location, user_agent
FROM d
