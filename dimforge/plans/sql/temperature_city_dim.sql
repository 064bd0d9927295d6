SELECT DISTINCT upper(City) AS city,
       CASE WHEN upper(right(trim(Latitude), 1)) IN ('N', 'E') THEN 1 ELSE -1 END
         * TRY_CAST(left(trim(Latitude), length(trim(Latitude)) - 1) AS DOUBLE) AS latitude,
       CASE WHEN upper(right(trim(Longitude), 1)) IN ('N', 'E') THEN 1 ELSE -1 END
         * TRY_CAST(left(trim(Longitude), length(trim(Longitude)) - 1) AS DOUBLE) AS longitude
FROM city_temperatures
WHERE Country = 'United States'
