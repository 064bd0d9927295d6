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
