WITH p AS (SELECT DISTINCT * FROM play_log WHERE page = 'NextSong' AND userId <> '')
SELECT CAST(make_timestamp(ts * 1000) AS DATE) AS day, level,
       count(DISTINCT userId) AS listeners, count(*) AS plays
FROM p GROUP BY ALL
