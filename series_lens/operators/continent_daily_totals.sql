-- Daily totals per continent over landed rows deduplicated per (date, territory).
WITH typed AS (
  SELECT CASE WHEN regexp_matches(dateRep, '^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$')
              THEN CAST(try_strptime(dateRep, '%d/%m/%Y') AS DATE) END AS date,
         cases, deaths, countriesAndTerritories AS country, continentExp AS continent
  FROM case_records),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY date, country
                               ORDER BY cases DESC NULLS LAST, deaths DESC NULLS LAST) AS rn
  FROM typed WHERE date IS NOT NULL AND country IS NOT NULL),
d AS (SELECT * FROM ranked WHERE rn = 1)
SELECT date, continent, COUNT(DISTINCT country) AS territories,
       CAST(SUM(cases) AS BIGINT) AS cases, CAST(SUM(deaths) AS BIGINT) AS deaths
FROM d GROUP BY date, continent
