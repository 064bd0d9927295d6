WITH p AS (
    SELECT DISTINCT * FROM play_log WHERE page = 'NextSong'
), pairs AS (
    SELECT song, artist, count(*) AS plays,
           count(*) FILTER (NOT EXISTS (SELECT 1 FROM song_records r
                                        WHERE r.title = p.song AND r.artist_name = p.artist AND r.duration = p.length)) AS unmatched_plays
    FROM p
    GROUP BY song, artist
)
SELECT song, artist, plays, unmatched_plays,
       CASE WHEN EXISTS (SELECT 1 FROM song_records r WHERE r.title = song AND r.artist_name = artist) THEN 'length'
            WHEN EXISTS (SELECT 1 FROM song_records r WHERE lower(trim(r.title)) = lower(trim(song))
                                                        AND lower(trim(r.artist_name)) = lower(trim(artist))) THEN 'spelling'
            WHEN EXISTS (SELECT 1 FROM song_records r WHERE r.title = song) THEN 'artist'
            ELSE 'absent' END AS reason
FROM pairs
WHERE unmatched_plays > 0
