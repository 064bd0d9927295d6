WITH readings AS (
  SELECT DISTINCT * FROM city_temperatures WHERE Country = 'United States'
), cities AS (
  SELECT upper(City) AS city,
         CASE WHEN upper(right(trim(Latitude), 1)) IN ('N', 'E') THEN 1 ELSE -1 END
           * TRY_CAST(left(trim(Latitude), length(trim(Latitude)) - 1) AS DOUBLE) AS latitude,
         CASE WHEN upper(right(trim(Longitude), 1)) IN ('N', 'E') THEN 1 ELSE -1 END
           * TRY_CAST(left(trim(Longitude), length(trim(Longitude)) - 1) AS DOUBLE) AS longitude,
         avg(TRY_CAST(trim(CAST(AverageTemperature AS VARCHAR)) AS DOUBLE)) AS mean_temp
  FROM readings GROUP BY ALL
), airports AS (
  SELECT row_number() OVER () AS n, ident,
         TRY_CAST(trim(split_part(coordinates, ',', 1)) AS DOUBLE) AS lon,
         TRY_CAST(trim(substr(coordinates, strpos(coordinates, ',') + 1)) AS DOUBLE) AS lat
  FROM airport_codes WHERE iso_country = 'US'
), pairs AS (
  SELECT n, c.*, 2 * 6371 * asin(sqrt(pow(sin(radians(latitude - lat) / 2), 2)
           + cos(radians(lat)) * cos(radians(latitude)) * pow(sin(radians(longitude - lon) / 2), 2))) AS distance_km
  FROM airports, cities c WHERE lat + lon + latitude + longitude IS NOT NULL
), best AS (
  SELECT * FROM pairs QUALIFY row_number() OVER (PARTITION BY n ORDER BY distance_km, city, latitude, longitude) = 1
)
SELECT ident, city, latitude, longitude, distance_km, mean_temp FROM airports LEFT JOIN best USING (n)
