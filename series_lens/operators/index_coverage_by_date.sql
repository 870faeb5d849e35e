-- Shares contributing an open, a close and both to each day's index.
WITH q AS (
  SELECT CASE WHEN regexp_matches("Date", '^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}$')
              THEN CAST(try_strptime("Date", '%Y-%m-%d') AS DATE) END AS date, *
  FROM share_quotes)
SELECT date, COUNT(DISTINCT Share) AS shares,
       COUNT(DISTINCT Share) FILTER (WHERE "Open" IS NOT NULL) AS with_open,
       COUNT(DISTINCT Share) FILTER (WHERE "Close" IS NOT NULL) AS with_close,
       COUNT(DISTINCT Share) FILTER (WHERE "Open" IS NOT NULL AND "Close" IS NOT NULL) AS with_both
FROM q WHERE date IS NOT NULL GROUP BY date
