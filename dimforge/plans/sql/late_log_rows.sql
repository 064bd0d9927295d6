WITH r AS (
  SELECT source_file,
         CAST(regexp_extract(source_file, '(\d{4}-\d{2}-\d{2})-events\.json$', 1) AS DATE) AS file_date,
         CAST(make_timestamp(ts * 1000) AS DATE) AS day
  FROM play_log
)
SELECT source_file, file_date, count(*) AS rows,
       count(*) FILTER (WHERE day < file_date) AS late_rows,
       CAST(coalesce(max(CASE WHEN day < file_date THEN date_diff('day', day, file_date) END), 0) AS INTEGER) AS max_days_late
FROM r GROUP BY source_file, file_date
