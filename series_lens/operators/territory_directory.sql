-- One attribute row per territory code.
SELECT geoId, MIN(countriesAndTerritories) AS name, MIN(countryterritoryCode) AS code,
       MIN(continentExp) AS continent, MIN(popData2019) AS population, COUNT(*) AS rows
FROM case_records GROUP BY geoId
