-- Panel rows beside the same day's index row; days without one drop out.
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
  SELECT a.date, COALESCE(a.cases, 0) AS cases, COALESCE(a.deaths, 0) AS deaths, a.country, a.continent,
         COALESCE(b.cases, 0) AS cases_prev, COALESCE(b.deaths, 0) AS dead_prev,
         COALESCE(CAST(a.cases - b.cases AS DOUBLE) / NULLIF(b.cases, 0), 0) AS cases_rel_diff,
         COALESCE(CAST(a.deaths - b.deaths AS DOUBLE) / NULLIF(b.deaths, 0), 0) AS deaths_rel_diff
  FROM d a LEFT JOIN d b ON b.country = a.country AND b.date = a.date - 1),
q AS (
  SELECT DISTINCT
         CASE WHEN regexp_matches("Date", '^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}$')
              THEN CAST(try_strptime("Date", '%Y-%m-%d') AS DATE) END AS date,
         Share AS share, CAST("Open" AS DECIMAL(18,4)) AS open, CAST("Close" AS DECIMAL(18,4)) AS close
  FROM share_quotes),
idx AS (
  SELECT date, SUM(open) AS open, SUM(close) AS close, SUM(close) - SUM(open) AS diff
  FROM q WHERE date IS NOT NULL GROUP BY date)
SELECT p.*, CAST(i.open AS DECIMAL(28,4)) AS open, CAST(i.close AS DECIMAL(28,4)) AS close,
       CAST(i.diff AS DECIMAL(29,4)) AS diff
FROM panel p JOIN idx i ON i.date = p.date
