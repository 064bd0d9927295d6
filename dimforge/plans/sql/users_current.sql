WITH p AS (
  SELECT TRY_CAST(userId AS INTEGER) AS user_id, firstName, lastName, gender, level,
         ts, sessionId, itemInSession
  FROM play_log
  WHERE page = 'NextSong' AND TRY_CAST(userId AS INTEGER) IS NOT NULL
), a AS (
  SELECT user_id,
         arg_min({'f': firstName, 'l': lastName, 'g': gender}, (ts, sessionId, itemInSession, firstName, lastName, gender)) AS first,
         arg_max({'v': level}, (ts, sessionId, itemInSession, level)) AS last
  FROM p GROUP BY user_id
)
SELECT user_id, first.f AS first_name, first.l AS last_name, first.g AS gender, last.v AS level FROM a
