WITH p AS (SELECT DISTINCT * FROM play_log WHERE page = 'NextSong')
SELECT CAST(isodow(make_timestamp(ts * 1000)) - 1 AS INTEGER) AS weekday,
       CAST(hour(make_timestamp(ts * 1000)) AS INTEGER) AS hour,
       count(*) AS plays,
       count(DISTINCT CASE WHEN userId <> '' THEN userId END) AS listeners,
       count(*) FILTER (WHERE level = 'paid') AS paid_plays
FROM p GROUP BY ALL
