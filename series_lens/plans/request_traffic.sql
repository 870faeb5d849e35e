-- Report-service load per UTC day, with the cache walked per key in submission order.
WITH RECURSIVE v AS (
  SELECT request_id, epoch_us(submitted_at) AS t,
         CAST(year(start_date) AS VARCHAR) || '-' || CAST(month(start_date) AS VARCHAR) || '-' || CAST(day(start_date) AS VARCHAR)
       || '/' || CAST(year(end_date) AS VARCHAR) || '-' || CAST(month(end_date) AS VARCHAR) || '-' || CAST(day(end_date) AS VARCHAR)
       || '/' || COALESCE(measure, 'deaths') || CASE WHEN relative THEN '_rel_diff' ELSE '' END
       || '/' || array_to_string(list_sort(list_distinct(entities)), ',')
       || '/' || CASE WHEN (year(end_date) - year(start_date)) + (month(end_date) - month(start_date)) > 4 THEN 'month'
                      WHEN end_date - start_date >= 28 THEN 'week' ELSE 'day' END AS k
  FROM report_requests
  WHERE start_date IS NOT NULL AND end_date IS NOT NULL AND len(entities) > 0),
o AS (SELECT *, row_number() OVER (PARTITION BY k ORDER BY t, request_id) AS rn FROM v),
walk(k, rn, request_id, open_t, open_id, hit) AS (
  SELECT k, rn, request_id, t, request_id, false FROM o WHERE rn = 1
  UNION ALL
  SELECT o.k, o.rn, o.request_id,
         CASE WHEN o.t - w.open_t < 300000000 THEN w.open_t ELSE o.t END,
         CASE WHEN o.t - w.open_t < 300000000 THEN w.open_id ELSE o.request_id END,
         o.t - w.open_t < 300000000
  FROM walk w JOIN o ON o.k = w.k AND o.rn = w.rn + 1),
decided AS (SELECT request_id, hit FROM walk),
base AS (
  SELECT request_id, DATE '1970-01-01' + CAST(floor(epoch(submitted_at) / 86400) AS INTEGER) AS day,
         CASE WHEN start_date IS NULL OR end_date IS NULL OR entities IS NULL OR len(entities) = 0
              THEN 1 ELSE 0 END AS rejected
  FROM report_requests)
SELECT b.day, COUNT(*) AS requests, SUM(b.rejected) AS rejected,
       SUM(CASE WHEN d.hit THEN 1 ELSE 0 END) AS hits,
       SUM(CASE WHEN d.hit = false THEN 1 ELSE 0 END) AS misses,
       COUNT(DISTINCT v.k) AS distinct_reports
FROM base b LEFT JOIN decided d USING (request_id) LEFT JOIN v USING (request_id)
GROUP BY b.day
