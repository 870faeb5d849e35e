-- (date, territory) keys held by several rows, with the number of distinct full rows.
WITH k AS (
  SELECT CASE WHEN regexp_matches(dateRep, '^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$')
              THEN CAST(try_strptime(dateRep, '%d/%m/%Y') AS DATE) END AS date,
         countriesAndTerritories AS country, *
  FROM case_records),
full_rows AS (SELECT DISTINCT * FROM k WHERE date IS NOT NULL AND country IS NOT NULL),
counts AS (SELECT date, country, COUNT(*) AS rows FROM k
           WHERE date IS NOT NULL AND country IS NOT NULL GROUP BY date, country HAVING COUNT(*) > 1)
SELECT c.date, c.country, c.rows,
       (SELECT COUNT(*) FROM full_rows f WHERE f.date = c.date AND f.country = c.country) AS distinct_rows
FROM counts c
