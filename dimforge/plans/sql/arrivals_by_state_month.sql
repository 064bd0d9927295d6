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
)
, states AS (
  SELECT code AS abbr_code, min(label) AS state FROM parsed WHERE block = 'i94addrl' GROUP BY code
), a AS (SELECT DISTINCT * FROM arrivals)
SELECT a.i94addr AS state_code, CAST(a.i94mon AS INTEGER) AS month, s.state,
       count(*) AS arrivals, count(a.depdate) AS with_departure
FROM a LEFT JOIN states s ON a.i94addr = s.abbr_code
GROUP BY a.i94addr, CAST(a.i94mon AS INTEGER), s.state
