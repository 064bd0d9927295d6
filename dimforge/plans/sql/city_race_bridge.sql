SELECT upper(City || StateCode) AS idx,
       CASE Race WHEN 'Hispanic or Latino' THEN 1 WHEN 'White' THEN 2 WHEN 'Asian' THEN 3
                 WHEN 'Black or African-American' THEN 4 WHEN 'American Indian and Alaska Native' THEN 5
       END AS race_code
FROM city_demographics
