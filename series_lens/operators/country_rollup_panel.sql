-- Territories rolled up to the parent country code per day, with the previous day.
WITH r AS (
  SELECT CASE WHEN regexp_matches(dateRep, '^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$')
              THEN CAST(try_strptime(dateRep, '%d/%m/%Y') AS DATE) END AS date,
         geoId, countryterritoryCode AS code, cases, deaths
  FROM case_records),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY date, geoId
                               ORDER BY cases DESC NULLS LAST, deaths DESC NULLS LAST, code DESC) AS rn
  FROM r WHERE date IS NOT NULL AND code IS NOT NULL),
per_code AS (
  SELECT date, code, COUNT(DISTINCT geoId) AS territories, CAST(SUM(cases) AS BIGINT) AS cases,
         CAST(SUM(deaths) AS BIGINT) AS deaths
  FROM ranked WHERE rn = 1 GROUP BY date, code)
SELECT a.date, a.code, a.territories, a.cases, a.deaths, b.cases AS cases_prev,
       CAST(a.cases - b.cases AS DOUBLE) / NULLIF(b.cases, 0) AS cases_rel_diff
FROM per_code a LEFT JOIN per_code b ON b.code = a.code AND b.date = a.date - 1
