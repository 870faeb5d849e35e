-- Landed rows the refresh cannot use, with the reason.
SELECT * FROM (
  SELECT CASE WHEN NOT COALESCE(regexp_matches(dateRep, '^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$'), false)
                   OR try_strptime(dateRep, '%d/%m/%Y') IS NULL THEN 'bad_date'
              WHEN countriesAndTerritories IS NULL THEN 'missing_territory' END AS reason,
         dateRep, day, month, year, cases, deaths, countriesAndTerritories, geoId,
         countryterritoryCode, popData2019, continentExp, notification_rate_14d
  FROM case_records) t
WHERE reason IS NOT NULL
