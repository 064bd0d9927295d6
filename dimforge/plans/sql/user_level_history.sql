WITH p AS (
    SELECT DISTINCT *, TRY_CAST(userId AS INTEGER) AS user_id
    FROM play_log
    WHERE page = 'NextSong' AND TRY_CAST(userId AS INTEGER) IS NOT NULL
), placed AS (
    SELECT user_id, level, ts,
           row_number() OVER (PARTITION BY user_id ORDER BY ts NULLS FIRST, sessionId NULLS FIRST, itemInSession NULLS FIRST,
                                                            level NULLS FIRST) AS place
    FROM p
), marked AS (
    SELECT *, CAST(place = 1 OR level IS DISTINCT FROM lag(level) OVER (PARTITION BY user_id ORDER BY place) AS INTEGER) AS new
    FROM placed
), numbered AS (
    SELECT *, sum(new) OVER (PARTITION BY user_id ORDER BY place) AS spell
    FROM marked
), spells AS (
    SELECT user_id, spell, level, arg_min_null(ts, place) AS first_ts, count(*) AS plays
    FROM numbered
    GROUP BY user_id, spell, level
)
SELECT user_id, CAST(spell AS INTEGER) AS spell, level, make_timestamp(first_ts * 1000) AS valid_from,
       make_timestamp(lead(first_ts) OVER (PARTITION BY user_id ORDER BY spell) * 1000) AS valid_to, plays
FROM spells
