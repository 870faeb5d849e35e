-- Running case and death totals per territory, as a correlated sum over earlier days.
WITH typed AS (
  SELECT CASE WHEN regexp_matches(dateRep, '^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$')
              THEN CAST(try_strptime(dateRep, '%d/%m/%Y') AS DATE) END AS date,
         cases, deaths, countriesAndTerritories AS country, continentExp AS continent
  FROM case_records),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY date, country
                               ORDER BY cases DESC NULLS LAST, deaths DESC NULLS LAST) AS rn
  FROM typed WHERE date IS NOT NULL AND country IS NOT NULL),
d AS (SELECT date, country, cases, deaths FROM ranked WHERE rn = 1)
SELECT a.country, a.date, a.cases, a.deaths,
       CAST(SUM(COALESCE(b.cases, 0)) AS BIGINT) AS cumulative_cases,
       CAST(SUM(COALESCE(b.deaths, 0)) AS BIGINT) AS cumulative_deaths
FROM d a JOIN d b ON b.country = a.country AND b.date <= a.date
GROUP BY a.country, a.date, a.cases, a.deaths
