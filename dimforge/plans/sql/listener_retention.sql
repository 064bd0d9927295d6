WITH active AS (
  SELECT DISTINCT userId, CAST(date_trunc('week', epoch_ms(ts)) AS DATE) AS week
  FROM play_log WHERE page = 'NextSong' AND userId <> ''
), first AS (SELECT userId, min(week) AS cohort_week FROM active GROUP BY userId
), sizes AS (SELECT cohort_week, count(*) AS cohort_size FROM first GROUP BY cohort_week
), weeks AS (
  SELECT CAST(unnest(generate_series((SELECT min(week) FROM active), (SELECT max(week) FROM active), INTERVAL 7 DAY)) AS DATE) AS week)
SELECT s.cohort_week, CAST((w.week - s.cohort_week) / 7 AS INT) AS week_number, s.cohort_size,
       (SELECT count(*) FROM active a JOIN first f USING (userId) WHERE f.cohort_week = s.cohort_week AND a.week = w.week) AS listeners
FROM sizes s JOIN weeks w ON w.week >= s.cohort_week
