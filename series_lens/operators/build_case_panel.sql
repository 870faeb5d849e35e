-- The served case panel, with the previous calendar day found by a self-join.
WITH typed AS (
  SELECT CASE WHEN regexp_matches(dateRep, '^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$')
              THEN CAST(try_strptime(dateRep, '%d/%m/%Y') AS DATE) END AS date,
         cases, deaths, countriesAndTerritories AS country, continentExp AS continent
  FROM case_records),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY date, country
                               ORDER BY cases DESC NULLS LAST, deaths DESC NULLS LAST) AS rn
  FROM typed
  WHERE continent = 'Europe' AND date IS NOT NULL AND country IS NOT NULL),
d AS (SELECT date, cases, deaths, country, continent FROM ranked WHERE rn = 1),
j AS (
  SELECT a.date, a.cases, a.deaths, a.country, a.continent,
         b.cases AS cases_prev, b.deaths AS dead_prev
  FROM d a LEFT JOIN d b ON b.country = a.country AND b.date = a.date - 1)
SELECT date, COALESCE(cases, 0) AS cases, COALESCE(deaths, 0) AS deaths, country, continent,
       COALESCE(cases_prev, 0) AS cases_prev, COALESCE(dead_prev, 0) AS dead_prev,
       COALESCE(CAST(cases - cases_prev AS DOUBLE) / NULLIF(cases_prev, 0), 0) AS cases_rel_diff,
       COALESCE(CAST(deaths - dead_prev AS DOUBLE) / NULLIF(dead_prev, 0), 0) AS deaths_rel_diff
FROM j
