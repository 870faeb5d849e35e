-- The served basket index: sums over distinct quotes per date, and the move of the sums.
WITH q AS (
  SELECT DISTINCT
         CASE WHEN regexp_matches("Date", '^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}$')
              THEN CAST(try_strptime("Date", '%Y-%m-%d') AS DATE) END AS date,
         Share AS share, CAST("Open" AS DECIMAL(18,4)) AS open,
         CAST("Close" AS DECIMAL(18,4)) AS close
  FROM share_quotes)
SELECT date, CAST(SUM(open) AS DECIMAL(28,4)) AS open, CAST(SUM(close) AS DECIMAL(28,4)) AS close,
       CAST(SUM(close) - SUM(open) AS DECIMAL(29,4)) AS diff
FROM q WHERE date IS NOT NULL GROUP BY date
