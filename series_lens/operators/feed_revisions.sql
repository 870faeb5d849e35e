-- Landed day counts a winning later fetch changed.
WITH docs AS (
  SELECT doc_id, fetched_at, body, json_valid(body) AS ok FROM feed_documents),
arr AS (
  SELECT doc_id, fetched_at, json_extract(body, '$.records') AS records
  FROM docs WHERE ok AND json_type(body, '$.records') = 'ARRAY'),
recs AS (
  SELECT doc_id, fetched_at, r.rec, r.pos
  FROM arr, LATERAL (SELECT unnest(CAST(records AS JSON[])) AS rec,
                            generate_subscripts(CAST(records AS JSON[]), 1) AS pos) r),
flat AS (
  SELECT doc_id, fetched_at, pos,
         json_extract_string(rec, '$.dateRep') AS dateRep,
         TRY_CAST(json_extract_string(rec, '$.cases') AS BIGINT) AS cases,
         TRY_CAST(json_extract_string(rec, '$.deaths') AS BIGINT) AS deaths,
         json_extract_string(rec, '$.countriesAndTerritories') AS countriesAndTerritories,
         json_extract_string(rec, '$.continentExp') AS continentExp,
         json_extract_string(rec, '$.geoId') AS geoId,
         json_extract_string(rec, '$.countryterritoryCode') AS countryterritoryCode,
         TRY_CAST(json_extract_string(rec, '$.popData2019') AS BIGINT) AS popData2019,
         json_extract_string(rec, '$.day') AS day,
         json_extract_string(rec, '$.month') AS month,
         json_extract_string(rec, '$.year') AS year
  FROM recs),
upd AS (
  SELECT CASE WHEN regexp_matches(dateRep, '^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$')
              THEN CAST(try_strptime(dateRep, '%d/%m/%Y') AS DATE) END AS date,
         countriesAndTerritories AS country, continentExp AS continent, cases, deaths,
         doc_id, fetched_at, pos
  FROM flat),
win AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY date, country
                                 ORDER BY fetched_at DESC, doc_id DESC, pos DESC) AS rn
    FROM upd WHERE date IS NOT NULL AND country IS NOT NULL) WHERE rn = 1),
typed AS (
  SELECT CASE WHEN regexp_matches(dateRep, '^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$')
              THEN CAST(try_strptime(dateRep, '%d/%m/%Y') AS DATE) END AS date,
         cases, deaths, countriesAndTerritories AS country, continentExp AS continent
  FROM case_records),
base AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY date, country
                                 ORDER BY cases DESC NULLS LAST, deaths DESC NULLS LAST) AS rn
    FROM typed WHERE date IS NOT NULL AND country IS NOT NULL) WHERE rn = 1)
SELECT b.date, b.country, b.cases AS landed_cases, b.deaths AS landed_deaths, w.cases, w.deaths,
       w.doc_id, w.fetched_at
FROM base b JOIN win w ON w.date = b.date AND w.country = b.country
WHERE b.cases IS DISTINCT FROM w.cases OR b.deaths IS DISTINCT FROM w.deaths
