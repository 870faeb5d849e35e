-- Requested names without a served territory, matched regardless of case for suggestions.
WITH n AS (SELECT request_id, unnest(list_distinct(entities)) AS name FROM report_requests
           WHERE start_date IS NOT NULL AND end_date IS NOT NULL AND len(entities) > 0),
p AS (SELECT DISTINCT countriesAndTerritories AS country FROM case_records
      WHERE continentExp = 'Europe' AND countriesAndTerritories IS NOT NULL
        AND regexp_full_match(dateRep, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') AND try_strptime(dateRep, '%d/%m/%Y') IS NOT NULL)
SELECT name, count(*) AS requests, name IN (SELECT countriesAndTerritories FROM case_records
                                            WHERE countriesAndTerritories IS NOT NULL) AS in_feed,
       coalesce((SELECT list(country ORDER BY country) FROM p WHERE lower(p.country) = lower(n.name)), []) AS suggestions
FROM n WHERE name IS NOT NULL AND name NOT IN (SELECT country FROM p) GROUP BY name
