-- Latest report, totals to date and staleness per territory.
WITH typed AS (
  SELECT CASE WHEN regexp_matches(dateRep, '^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$')
              THEN CAST(try_strptime(dateRep, '%d/%m/%Y') AS DATE) END AS date,
         cases, deaths, countriesAndTerritories AS country
  FROM case_records),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY date, country
                               ORDER BY cases DESC NULLS LAST, deaths DESC NULLS LAST) AS rn
  FROM typed WHERE date IS NOT NULL AND country IS NOT NULL),
d AS (SELECT * FROM ranked WHERE rn = 1),
last AS (SELECT country, MAX(date) AS last_date FROM d GROUP BY country)
SELECT l.country, l.last_date, x.cases, x.deaths,
       (SELECT CAST(SUM(COALESCE(cases, 0)) AS BIGINT) FROM d WHERE d.country = l.country) AS cumulative_cases,
       (SELECT CAST(SUM(COALESCE(deaths, 0)) AS BIGINT) FROM d WHERE d.country = l.country) AS cumulative_deaths,
       CAST(DATE '2021-11-30' - l.last_date AS INTEGER) AS days_since_report
FROM last l JOIN d x ON x.country = l.country AND x.date = l.last_date
