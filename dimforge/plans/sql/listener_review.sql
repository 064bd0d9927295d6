WITH p AS (
  SELECT *, TRY_CAST(userId AS INT) AS user_id, CAST(epoch_ms(ts) AS DATE) AS day
  FROM (SELECT DISTINCT * FROM play_log) WHERE page = 'NextSong' AND TRY_CAST(userId AS INT) IS NOT NULL
), artists AS (
  SELECT user_id, artist, row_number() OVER (PARTITION BY user_id ORDER BY count(*) DESC, artist) AS n
  FROM p WHERE artist IS NOT NULL GROUP BY user_id, artist
), songs AS (
  SELECT user_id, song, artist, row_number() OVER (PARTITION BY user_id ORDER BY count(*) DESC, song, artist) AS n
  FROM p WHERE song IS NOT NULL AND artist IS NOT NULL GROUP BY user_id, song, artist
), days AS (
  SELECT user_id, day, day - CAST(row_number() OVER (PARTITION BY user_id ORDER BY day) AS INT) AS run
  FROM (SELECT DISTINCT user_id, day FROM p)
), runs AS (
  SELECT user_id, CAST(count(*) AS INT) AS streak_days, min(day) AS streak_start,
         row_number() OVER (PARTITION BY user_id ORDER BY count(*) DESC, min(day)) AS n
  FROM days GROUP BY user_id, run
), totals AS (SELECT user_id, count(*) AS plays, CAST(coalesce(sum(CAST(length AS DECIMAL(28, 9))), 0) AS DOUBLE) / 60 AS minutes FROM p GROUP BY user_id)
SELECT t.user_id, t.plays, t.minutes, a.artist AS top_artist, s.song AS top_song, s.artist AS top_song_artist,
       r.streak_days, r.streak_start
FROM totals t
LEFT JOIN artists a ON a.user_id = t.user_id AND a.n = 1
LEFT JOIN songs s ON s.user_id = t.user_id AND s.n = 1
JOIN runs r ON r.user_id = t.user_id AND r.n = 1
