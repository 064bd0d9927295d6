SELECT
  left(CASE WHEN regexp_matches(artist, '\S') THEN artist END, 256) AS artist,
  left(CASE WHEN regexp_matches(auth, '\S') THEN auth END, 256) AS auth,
  left(CASE WHEN regexp_matches(firstName, '\S') THEN firstName END, 256) AS first_name,
  left(CASE WHEN regexp_matches(gender, '\S') THEN gender END, 256) AS gender,
  itemInSession AS item_in_session,
  left(CASE WHEN regexp_matches(lastName, '\S') THEN lastName END, 256) AS last_name,
  length,
  left(CASE WHEN regexp_matches(level, '\S') THEN level END, 256) AS level,
  left(CASE WHEN regexp_matches(location, '\S') THEN location END, 256) AS location,
  left(CASE WHEN regexp_matches(method, '\S') THEN method END, 256) AS method,
  left(CASE WHEN regexp_matches(page, '\S') THEN page END, 256) AS page,
  registration,
  sessionId AS session_id,
  left(CASE WHEN regexp_matches(song, '\S') THEN song END, 256) AS song,
  status, ts, make_timestamp(ts * 1000) AS start_time,
  left(CASE WHEN regexp_matches(userAgent, '\S') THEN userAgent END, 256) AS user_agent,
  TRY_CAST(CASE WHEN regexp_matches(userId, '\S') THEN userId END AS INTEGER) AS user_id
FROM play_log
