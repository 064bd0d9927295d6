WITH a AS (
  SELECT *,
         CASE WHEN coordinates IS NULL THEN NULL ELSE split_part(coordinates, ',', 1) END AS lon_text,
         CASE WHEN strpos(coordinates, ',') > 0 THEN substr(coordinates, strpos(coordinates, ',') + 1) END AS lat_text
  FROM airport_codes
)
SELECT ident,
       CASE type WHEN 'closed' THEN 1 WHEN 'small_airport' THEN 2 WHEN 'medium_airport' THEN 3
                 WHEN 'large_airport' THEN 4 WHEN 'heliport' THEN 5 WHEN 'seaplane_base' THEN 6
                 WHEN 'balloonport' THEN 7 END AS airport_type_code,
       name AS airport_name,
       CASE WHEN regexp_matches(trim(elevation_ft), '^[+-]?[0-9]+$') THEN TRY_CAST(trim(elevation_ft) AS INTEGER) END AS elevation_ft,
       upper(municipality) AS city, iata_code,
       CAST(round(TRY_CAST(trim(lon_text) AS DECIMAL(38, 12)), 2) AS DOUBLE) AS airport_longitude,
       CAST(round(TRY_CAST(trim(lat_text) AS DECIMAL(38, 12)), 2) AS DOUBLE) AS airport_latitude
FROM a
