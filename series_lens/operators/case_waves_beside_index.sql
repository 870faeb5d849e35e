-- Waves of high incidence, numbered by difference of row numbers, beside the index sums of their days.
WITH c AS (SELECT CASE WHEN regexp_full_match(dateRep, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}')
                       THEN CAST(try_strptime(dateRep, '%d/%m/%Y') AS DATE) END AS date,
                  countriesAndTerritories AS country, cases, deaths FROM case_records),
d AS (SELECT * FROM c WHERE date IS NOT NULL AND country IS NOT NULL
      QUALIFY row_number() OVER (PARTITION BY date, country ORDER BY cases DESC NULLS LAST, deaths DESC NULLS LAST) = 1),
p AS (SELECT countriesAndTerritories AS country, max(popData2019) AS population FROM case_records
      WHERE popData2019 > 0 GROUP BY 1),
s AS (SELECT a.country, a.date, CAST(coalesce(sum(b.cases), 0) AS BIGINT) AS total
      FROM d a JOIN d b ON b.country = a.country AND b.date BETWEEN a.date - 13 AND a.date GROUP BY a.country, a.date),
f AS (SELECT country, min(date) AS first FROM d GROUP BY country),
i AS (SELECT s.country, s.date, p.population, CASE WHEN s.date >= f.first + 13 THEN total END AS cases_14d,
       CASE WHEN s.date >= f.first + 13 THEN total * 100000.0 / p.population END AS incidence_14d
FROM s JOIN f ON f.country = s.country LEFT JOIN p ON p.country = s.country),
h AS (SELECT i.*, d.cases, cases_14d * 100000 >= 120 * population AS high,
             row_number() OVER (PARTITION BY i.country ORDER BY i.date) AS n
      FROM i JOIN d ON d.country = i.country AND d.date = i.date),
w AS (SELECT country, date, cases, incidence_14d, n - row_number() OVER (PARTITION BY country ORDER BY date) AS wave
      FROM h WHERE high),
g AS (SELECT country, min(date) AS first_date, max(date) AS last_date, count(*) AS days,
             CAST(coalesce(sum(cases), 0) AS BIGINT) AS cases, max(incidence_14d) AS peak_incidence, wave
      FROM w GROUP BY country, wave),
q AS (SELECT DISTINCT CAST(try_strptime(Date, '%Y-%m-%d') AS DATE) AS date, Share,
             CAST(Open AS DECIMAL(18,4)) AS open, CAST(Close AS DECIMAL(18,4)) AS close FROM share_quotes),
x AS (SELECT date, sum(close) - sum(open) AS diff FROM q WHERE date IS NOT NULL GROUP BY date)
SELECT g.country, first_date, last_date, days, cases,
       (SELECT min(w.date) FROM w WHERE w.country = g.country AND w.wave = g.wave
                                    AND w.incidence_14d = g.peak_incidence) AS peak_date,
       peak_incidence,
       (SELECT CAST(sum(diff) AS DECIMAL(38,4)) FROM x WHERE x.date BETWEEN first_date AND last_date) AS index_move
FROM g
