WITH p AS (
  SELECT *, make_timestamp(CAST(ts // 1000 AS BIGINT) * 1000000) AS start_time
  FROM play_log
  WHERE page = 'NextSong' AND TRY_CAST(userId AS INTEGER) IS NOT NULL
)
SELECT md5(CAST(p.sessionId AS VARCHAR) || '|' || strftime(p.start_time, '%Y-%m-%d %H:%M:%S')) AS songplay_id,
       p.start_time, TRY_CAST(p.userId AS INTEGER) AS user_id, p.level, s.song_id, s.artist_id,
       p.sessionId AS session_id, p.location, p.userAgent AS user_agent
FROM p LEFT JOIN song_records s
  ON p.song = s.title AND p.artist = s.artist_name AND p.length = s.duration
