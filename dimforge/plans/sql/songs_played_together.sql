WITH played AS (
  SELECT DISTINCT sessionId, song, artist FROM play_log WHERE page = 'NextSong' AND song IS NOT NULL AND artist IS NOT NULL
), shared AS (
  SELECT a.song, a.artist, b.song AS other_song, b.artist AS other_artist, count(*) AS sessions
  FROM played a JOIN played b ON a.sessionId = b.sessionId AND (a.song <> b.song OR a.artist <> b.artist)
  GROUP BY ALL
)
SELECT * FROM (
  SELECT song, artist, CAST(row_number() OVER (PARTITION BY song, artist ORDER BY sessions DESC, other_song, other_artist) AS INT) AS rank,
         other_song, other_artist, sessions
  FROM shared)
WHERE rank <= 10
