SELECT upper(municipality) AS city, substr(iso_region, 4, 5) AS state_code, 'United States' AS country
FROM airport_codes
