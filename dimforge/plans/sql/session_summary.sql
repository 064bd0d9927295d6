WITH e AS (SELECT DISTINCT * FROM play_log)
SELECT sessionId AS session_id,
       max(TRY_CAST(CASE WHEN userId <> '' THEN userId END AS INTEGER)) AS user_id,
       make_timestamp(min(ts) * 1000) AS first_event,
       make_timestamp(max(ts) * 1000) AS last_event,
       count(*) AS events,
       count(*) FILTER (WHERE page = 'NextSong') AS plays,
       count(DISTINCT CASE WHEN page = 'NextSong' THEN {'s': song, 'a': artist} END) AS distinct_songs,
       coalesce(bool_or(page = 'NextSong' AND level = 'paid'), false) AS paid
FROM e GROUP BY sessionId
