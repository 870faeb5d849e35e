-- Weekly contribution of each share to the basket move.
WITH q AS (
  SELECT DISTINCT
         CASE WHEN regexp_matches("Date", '^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}$')
              THEN CAST(try_strptime("Date", '%Y-%m-%d') AS DATE) END AS date,
         Share AS share, CAST("Open" AS DECIMAL(18,4)) AS open, CAST("Close" AS DECIMAL(18,4)) AS close
  FROM share_quotes),
s AS (
  SELECT share, CAST(year(date) AS INTEGER) AS year, CAST(strftime(date, '%U') AS INTEGER) AS week,
         COUNT(*) AS quotes,
         COALESCE(SUM(close), 0) - COALESCE(SUM(open), 0) AS contribution
  FROM q WHERE date IS NOT NULL GROUP BY 1, 2, 3),
t AS (SELECT year, week, SUM(contribution) AS total FROM s GROUP BY 1, 2)
SELECT s.share, s.year, s.week, s.quotes, CAST(s.contribution AS DECIMAL(38,4)) AS contribution,
       CAST(s.contribution AS DOUBLE) / NULLIF(CAST(t.total AS DOUBLE), 0) AS weight
FROM s JOIN t USING (year, week)
