-- The saved weekly comparison report of the VLK territories.
WITH typed AS (
  SELECT CASE WHEN regexp_matches(dateRep, '^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$')
              THEN CAST(try_strptime(dateRep, '%d/%m/%Y') AS DATE) END AS date,
         cases, deaths, countriesAndTerritories AS country, continentExp AS continent
  FROM case_records),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY date, country
                               ORDER BY cases DESC NULLS LAST, deaths DESC NULLS LAST) AS rn
  FROM typed WHERE continent = 'Europe' AND date IS NOT NULL AND country IS NOT NULL),
d AS (SELECT date, cases, deaths, country, continent FROM ranked WHERE rn = 1),
panel AS (
  SELECT a.date, COALESCE(a.cases, 0) AS cases, COALESCE(a.deaths, 0) AS deaths, a.country,
         COALESCE(CAST(a.cases - b.cases AS DOUBLE) / NULLIF(b.cases, 0), 0) AS cases_rel_diff,
         COALESCE(CAST(a.deaths - b.deaths AS DOUBLE) / NULLIF(b.deaths, 0), 0) AS deaths_rel_diff
  FROM d a LEFT JOIN d b ON b.country = a.country AND b.date = a.date - 1),
q AS (
  SELECT DISTINCT
         CASE WHEN regexp_matches("Date", '^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}$')
              THEN CAST(try_strptime("Date", '%Y-%m-%d') AS DATE) END AS date,
         Share AS share, CAST("Open" AS DECIMAL(18,4)) AS open, CAST("Close" AS DECIMAL(18,4)) AS close
  FROM share_quotes),
idx AS (SELECT date, SUM(close) - SUM(open) AS diff FROM q WHERE date IS NOT NULL GROUP BY date),
names AS (SELECT countriesAndTerritories AS country FROM case_records WHERE countryterritoryCode = 'VLK'
  UNION SELECT 'velkarad' UNION SELECT 'Unknown land 12'),
j AS (
  SELECT p.date, p.cases AS value, i.diff
  FROM panel p JOIN idx i ON i.date = p.date
  WHERE p.country IN (SELECT country FROM names) AND p.date BETWEEN DATE '2020-09-01' AND DATE '2021-02-28'),
per_day AS (SELECT date, SUM(value) AS value, SUM(diff) AS diff, MAX(diff) AS diff_once FROM j GROUP BY date),
g AS (
  SELECT CAST(year(date) AS INTEGER) AS year, CAST(CASE (CASE WHEN (year(DATE '2021-02-28') - year(DATE '2020-09-01')) + (month(DATE '2021-02-28') - month(DATE '2020-09-01')) > 4 THEN 'month'
       WHEN DATE '2021-02-28' - DATE '2020-09-01' >= 28 THEN 'week' ELSE 'day' END) WHEN 'day' THEN dayofyear(date)
                 WHEN 'week' THEN CAST(strftime(date, '%U') AS INTEGER) ELSE month(date) END AS INTEGER) AS period,
         CAST(SUM(value) AS DOUBLE) AS metric, CAST(SUM(diff) AS DECIMAL(38,4)) AS index_move
  FROM per_day GROUP BY 1, 2)
SELECT (CASE WHEN (year(DATE '2021-02-28') - year(DATE '2020-09-01')) + (month(DATE '2021-02-28') - month(DATE '2020-09-01')) > 4 THEN 'month'
       WHEN DATE '2021-02-28' - DATE '2020-09-01' >= 28 THEN 'week' ELSE 'day' END) AS grain, year, period, CASE (CASE WHEN (year(DATE '2021-02-28') - year(DATE '2020-09-01')) + (month(DATE '2021-02-28') - month(DATE '2020-09-01')) > 4 THEN 'month'
       WHEN DATE '2021-02-28' - DATE '2020-09-01' >= 28 THEN 'week' ELSE 'day' END) WHEN 'day' THEN strftime(make_date(year, 1, 1) + (period - 1), '%d.%m.%Y')
            WHEN 'week' THEN 'KW ' || CAST(period AS VARCHAR) || ' ' || CAST(year AS VARCHAR)
            ELSE list_extract(['Januar','Februar','März','April','Mai','Juni','Juli','August','September','Oktober','November','Dezember'], period) || ' ' || CAST(year AS VARCHAR) END AS label, metric, index_move,
       CAST(SUM(COALESCE(index_move, 0)) OVER (ORDER BY year, period ROWS UNBOUNDED PRECEDING) AS DECIMAL(38,4)) AS index_running
FROM g ORDER BY year, period
