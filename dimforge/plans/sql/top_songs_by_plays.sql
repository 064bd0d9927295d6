WITH p AS (SELECT DISTINCT * FROM play_log WHERE page = 'NextSong'),
c AS (
  SELECT song, artist, count(*) AS plays,
         count(DISTINCT CASE WHEN userId <> '' THEN userId END) AS listeners
  FROM p GROUP BY song, artist
)
SELECT CAST(row_number() OVER (ORDER BY plays DESC, song ASC, artist ASC) AS INTEGER) AS rank,
       song, artist, plays, listeners
FROM c
QUALIFY rank <= 10
