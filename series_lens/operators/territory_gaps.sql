-- Reporting span and missing calendar days per territory.
WITH typed AS (
  SELECT DISTINCT CASE WHEN regexp_matches(dateRep, '^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$')
              THEN CAST(try_strptime(dateRep, '%d/%m/%Y') AS DATE) END AS date,
         countriesAndTerritories AS country
  FROM case_records)
SELECT country, MIN(date) AS first_date, MAX(date) AS last_date, COUNT(*) AS days_reported,
       CAST(MAX(date) - MIN(date) + 1 - COUNT(*) AS BIGINT) AS days_missing
FROM typed WHERE date IS NOT NULL AND country IS NOT NULL GROUP BY country
