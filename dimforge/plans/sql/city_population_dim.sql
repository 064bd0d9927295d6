WITH d AS (
  SELECT DISTINCT City, StateCode, MalePopulation, FemalePopulation, NumberOfVeterans, ForeignBorn,
         MedianAge, AverageHouseholdSize
  FROM city_demographics
)
SELECT upper(City || StateCode) AS idx, upper(City) AS city, StateCode AS state_code,
       CASE WHEN regexp_matches(trim(MalePopulation), '^[+-]?[0-9]+$') THEN TRY_CAST(trim(MalePopulation) AS BIGINT) END AS male_pop,
       CASE WHEN regexp_matches(trim(FemalePopulation), '^[+-]?[0-9]+$') THEN TRY_CAST(trim(FemalePopulation) AS BIGINT) END AS female_pop,
       CASE WHEN regexp_matches(trim(NumberOfVeterans), '^[+-]?[0-9]+$') THEN TRY_CAST(trim(NumberOfVeterans) AS BIGINT) END AS num_vetarans,
       CASE WHEN regexp_matches(trim(ForeignBorn), '^[+-]?[0-9]+$') THEN TRY_CAST(trim(ForeignBorn) AS BIGINT) END AS foreign_born,
       TRY_CAST(trim(MedianAge) AS DOUBLE) AS median_age,
       TRY_CAST(trim(AverageHouseholdSize) AS DOUBLE) AS avg_household_size
FROM d
