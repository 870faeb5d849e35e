-- Quote feed profile per symbol.
WITH q AS (
  SELECT *, CASE WHEN regexp_matches("Date", '^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}$')
                 THEN CAST(try_strptime("Date", '%Y-%m-%d') AS DATE) END AS d
  FROM share_quotes),
dist AS (SELECT Share, COUNT(*) AS n FROM (SELECT DISTINCT * EXCLUDE (d) FROM q) GROUP BY Share)
SELECT q.Share AS share, COUNT(*) AS rows, COUNT(DISTINCT d) AS distinct_dates,
       MIN(d) AS first_date, MAX(d) AS last_date,
       COUNT(*) FILTER (WHERE "Open" IS NULL) AS missing_open,
       COUNT(*) FILTER (WHERE "Close" IS NULL) AS missing_close,
       COUNT(*) - ANY_VALUE(dist.n) AS repeated_rows,
       COUNT(*) FILTER (WHERE isodow(d) IN (6, 7)) AS weekend_rows
FROM q JOIN dist ON dist.Share = q.Share
GROUP BY q.Share
