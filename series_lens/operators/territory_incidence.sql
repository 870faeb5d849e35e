-- 14-day incidence, the sum as a self-join on calendar days.
WITH c AS (SELECT CASE WHEN regexp_full_match(dateRep, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}')
                       THEN CAST(try_strptime(dateRep, '%d/%m/%Y') AS DATE) END AS date,
                  countriesAndTerritories AS country, cases, deaths FROM case_records),
d AS (SELECT * FROM c WHERE date IS NOT NULL AND country IS NOT NULL
      QUALIFY row_number() OVER (PARTITION BY date, country ORDER BY cases DESC NULLS LAST, deaths DESC NULLS LAST) = 1),
p AS (SELECT countriesAndTerritories AS country, max(popData2019) AS population FROM case_records
      WHERE popData2019 > 0 GROUP BY 1),
s AS (SELECT a.country, a.date, CAST(coalesce(sum(b.cases), 0) AS BIGINT) AS total
      FROM d a JOIN d b ON b.country = a.country AND b.date BETWEEN a.date - 13 AND a.date GROUP BY a.country, a.date),
f AS (SELECT country, min(date) AS first FROM d GROUP BY country)
SELECT s.country, s.date, p.population, CASE WHEN s.date >= f.first + 13 THEN total END AS cases_14d,
       CASE WHEN s.date >= f.first + 13 THEN total * 100000.0 / p.population END AS incidence_14d
FROM s JOIN f ON f.country = s.country LEFT JOIN p ON p.country = s.country
