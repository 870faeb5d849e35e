-- European rows paired with every row of the same territory one day earlier.
WITH typed AS (
  SELECT CASE WHEN regexp_matches(dateRep, '^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$')
              THEN CAST(try_strptime(dateRep, '%d/%m/%Y') AS DATE) END AS date,
         cases, deaths, countriesAndTerritories AS country, continentExp AS continent
  FROM case_records),
e AS (SELECT * FROM typed WHERE continent = 'Europe' AND date IS NOT NULL AND country IS NOT NULL)
SELECT a.date, a.country, a.cases, a.deaths, b.cases AS cases_prev, b.deaths AS dead_prev,
       CAST(a.cases - b.cases AS DOUBLE) / NULLIF(b.cases, 0) AS cases_rel_diff,
       CAST(a.deaths - b.deaths AS DOUBLE) / NULLIF(b.deaths, 0) AS deaths_rel_diff
FROM e a LEFT JOIN e b ON b.country = a.country AND b.date = a.date - 1
