-- Every valid request answered as the single report would.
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
v AS (
  SELECT request_id, start_date, end_date, entities,
         COALESCE(measure, 'deaths') || CASE WHEN relative THEN '_rel_diff' ELSE '' END AS metric,
         CASE WHEN (year(end_date) - year(start_date)) + (month(end_date) - month(start_date)) > 4 THEN 'month'
              WHEN end_date - start_date >= 28 THEN 'week' ELSE 'day' END AS grain
  FROM report_requests
  WHERE start_date IS NOT NULL AND end_date IS NOT NULL AND len(entities) > 0),
ve AS (SELECT DISTINCT request_id, unnest(entities) AS country FROM v),
j AS (
  SELECT v.request_id, v.grain, p.date,
         CASE v.metric WHEN 'cases' THEN CAST(p.cases AS DOUBLE) WHEN 'deaths' THEN CAST(p.deaths AS DOUBLE)
              WHEN 'cases_rel_diff' THEN p.cases_rel_diff WHEN 'deaths_rel_diff' THEN p.deaths_rel_diff END AS value,
         i.diff
  FROM v JOIN ve ON ve.request_id = v.request_id
       JOIN panel p ON p.country = ve.country AND p.date BETWEEN v.start_date AND v.end_date
       JOIN idx i ON i.date = p.date),
g AS (
  SELECT request_id, grain, CAST(year(date) AS INTEGER) AS year,
         CAST(CASE grain WHEN 'day' THEN dayofyear(date)
                 WHEN 'week' THEN CAST(strftime(date, '%U') AS INTEGER) ELSE month(date) END AS INTEGER) AS period,
         CAST(SUM(value) AS DOUBLE) AS metric, CAST(SUM(diff) AS DECIMAL(38,4)) AS index_move
  FROM j GROUP BY 1, 2, 3, 4),
r AS (
  SELECT request_id, grain, year, period, CASE grain WHEN 'day' THEN strftime(make_date(year, 1, 1) + (period - 1), '%d.%m.%Y')
            WHEN 'week' THEN 'KW ' || CAST(period AS VARCHAR) || ' ' || CAST(year AS VARCHAR)
            ELSE list_extract(['Januar','Februar','März','April','Mai','Juni','Juli','August','September','Oktober','November','Dezember'], period) || ' ' || CAST(year AS VARCHAR) END AS label, metric, index_move,
         CAST(SUM(COALESCE(index_move, 0)) OVER (PARTITION BY request_id ORDER BY year, period
              ROWS UNBOUNDED PRECEDING) AS DECIMAL(38,4)) AS index_running
  FROM g)
SELECT * FROM r
