-- Distinct European territories with a usable row, ascending.
SELECT DISTINCT countriesAndTerritories AS country
FROM case_records
WHERE continentExp = 'Europe' AND countriesAndTerritories IS NOT NULL
  AND regexp_matches(dateRep, '^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$')
  AND try_strptime(dateRep, '%d/%m/%Y') IS NOT NULL
ORDER BY country
