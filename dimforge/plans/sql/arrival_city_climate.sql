WITH parsed AS (
WITH l AS (
  SELECT line_no, regexp_replace(line, '/\*.*?\*/', '', 'g') AS text FROM label_lines
), starts AS (
  SELECT line_no AS start, regexp_extract(text, '^\s*value\s+\$?([A-Za-z_][A-Za-z0-9_]*)', 1) AS block
  FROM l WHERE regexp_matches(text, '^\s*value\s+\$?[A-Za-z_]')
), ends AS (
  SELECT line_no AS stop FROM l
  WHERE regexp_replace(text, '''(?:[^'']|'''')*''', '', 'g') LIKE '%;%'
), ranges AS (
  SELECT s.block, s.start, min(e.stop) AS stop
  FROM starts s LEFT JOIN ends e ON e.stop >= s.start GROUP BY s.block, s.start
), entries AS (
  SELECT line_no,
         unnest(regexp_extract_all(text, '(''[^'']*''|[0-9]+)\s*=\s*(''(?:[^'']|'''')*'')', 1)) AS code,
         unnest(regexp_extract_all(text, '(''[^'']*''|[0-9]+)\s*=\s*(''(?:[^'']|'''')*'')', 2)) AS label
  FROM l
)
SELECT r.block,
       regexp_replace(regexp_replace(regexp_replace(e.code, '^\s+|\s+$', '', 'g'), '^''(.*)''$', '\1'), '^\s+|\s+$', '', 'g') AS code,
       regexp_replace(replace(regexp_replace(e.label, '^''|''$', '', 'g'), '''''', ''''), '^\s+|\s+$', '', 'g') AS label
FROM entries e JOIN ranges r ON e.line_no > r.start AND (r.stop IS NULL OR e.line_no <= r.stop)
), ports AS (
  SELECT code AS abbr_code, min(regexp_replace(split_part(label, ',', 1), '^\s+|\s+$', '', 'g')) AS city
  FROM parsed WHERE block = 'i94prtl' GROUP BY code
), temps AS (
WITH d AS (
  SELECT DISTINCT dt, AverageTemperature, AverageTemperatureUncertainty, City, Country
  FROM city_temperatures WHERE Country = 'United States'
)
SELECT TRY_CAST(dt AS DATE) AS date,
       TRY_CAST(trim(AverageTemperature) AS DOUBLE) AS avg_temp,
       TRY_CAST(trim(AverageTemperatureUncertainty) AS DOUBLE) AS avg_temp_var,
       upper(City) AS city, Country AS country,
       TRY_CAST(substr(dt, 1, 4) AS INTEGER) AS year,
       TRY_CAST(substr(dt, 6, 2) AS INTEGER) AS month
FROM d
), climate AS (
  SELECT city, month, avg(avg_temp) AS mean_temp FROM temps GROUP BY city, month
), counted AS (
  SELECT p.city, CAST(a.i94mon AS INTEGER) AS month, count(*) AS arrivals
  FROM (SELECT DISTINCT * FROM arrivals) a JOIN ports p ON a.i94port = p.abbr_code
  GROUP BY p.city, CAST(a.i94mon AS INTEGER)
)
SELECT c.city, c.month, c.arrivals, k.mean_temp
FROM counted c LEFT JOIN climate k ON c.city = k.city AND c.month = k.month
