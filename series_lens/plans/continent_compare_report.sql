-- The saved weekly report over continent daily totals for Europe and Asia.
WITH typed AS (
  SELECT CASE WHEN regexp_matches(dateRep, '^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$')
              THEN CAST(try_strptime(dateRep, '%d/%m/%Y') AS DATE) END AS date,
         cases, deaths, countriesAndTerritories AS country, continentExp AS continent
  FROM case_records),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY date, country
                               ORDER BY cases DESC NULLS LAST, deaths DESC NULLS LAST,
                                        continent DESC NULLS LAST) AS rn
  FROM typed WHERE date IS NOT NULL AND country IS NOT NULL),
per_continent AS (
  SELECT date, continent, SUM(cases) AS cases FROM ranked WHERE rn = 1 GROUP BY date, continent),
q AS (
  SELECT DISTINCT
         CASE WHEN regexp_matches("Date", '^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}$')
              THEN CAST(try_strptime("Date", '%Y-%m-%d') AS DATE) END AS date,
         Share AS share, CAST("Open" AS DECIMAL(18,4)) AS open, CAST("Close" AS DECIMAL(18,4)) AS close
  FROM share_quotes),
idx AS (SELECT date, SUM(close) - SUM(open) AS diff FROM q WHERE date IS NOT NULL GROUP BY date),
j AS (
  SELECT p.date, p.cases, i.diff FROM per_continent p JOIN idx i ON i.date = p.date
  WHERE p.continent IN ('Europe', 'Asia') AND p.date BETWEEN DATE '2020-09-01' AND DATE '2021-02-28'),
g AS (
  SELECT CAST(year(date) AS INTEGER) AS year, CAST(strftime(date, '%U') AS INTEGER) AS period,
         CAST(SUM(cases) AS DOUBLE) AS metric, CAST(SUM(diff) AS DECIMAL(38,4)) AS index_move
  FROM j GROUP BY 1, 2)
SELECT 'week' AS grain, year, period, 'KW ' || CAST(period AS VARCHAR) || ' ' || CAST(year AS VARCHAR) AS label,
       metric, index_move,
       CAST(SUM(COALESCE(index_move, 0)) OVER (ORDER BY year, period ROWS UNBOUNDED PRECEDING) AS DECIMAL(38,4)) AS index_running
FROM g ORDER BY year, period
