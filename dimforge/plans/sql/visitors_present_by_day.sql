WITH stays AS (
  SELECT i94addr AS state_code, DATE '1960-01-01' + CAST(arrdate AS INT) AS arrive, DATE '1960-01-01' + CAST(depdate AS INT) AS depart
  FROM (SELECT DISTINCT * FROM arrivals) WHERE depdate IS NULL OR depdate >= arrdate
), days AS (
  SELECT CAST(unnest(generate_series((SELECT min(arrive) FROM stays), (SELECT max(arrive) FROM stays), INTERVAL 1 DAY)) AS DATE) AS day
), states AS (SELECT DISTINCT state_code FROM stays)
SELECT s.state_code, d.day,
       count(*) FILTER (arrive = d.day) AS arrivals,
       count(*) FILTER (depart = d.day) AS departures,
       count(*) FILTER (arrive <= d.day AND (depart IS NULL OR depart >= d.day)) AS present,
       count(*) FILTER (arrive <= d.day AND depart IS NULL) AS no_departure
FROM states s CROSS JOIN days d JOIN stays t ON t.state_code IS NOT DISTINCT FROM s.state_code
GROUP BY s.state_code, d.day
