-- One typed row per record of every readable feed document.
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
  FROM recs)
SELECT doc_id, fetched_at, dateRep, cases, deaths, countriesAndTerritories, continentExp, geoId,
       countryterritoryCode, popData2019, day, month, year
FROM flat
