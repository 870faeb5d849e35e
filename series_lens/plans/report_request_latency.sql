-- The newest snapshot published by the time of each valid request, and its age.
WITH valid AS (
  SELECT request_id, submitted_at FROM report_requests
  WHERE start_date IS NOT NULL AND end_date IS NOT NULL AND len(entities) > 0),
found AS (
  SELECT v.request_id, v.submitted_at, r.run_id, r.published_at,
         row_number() OVER (PARTITION BY v.request_id ORDER BY r.published_at DESC NULLS LAST, r.run_id DESC) AS rn
  FROM valid v LEFT JOIN refresh_runs r ON r.published_at <= v.submitted_at)
SELECT request_id, submitted_at, run_id, published_at,
       CAST(epoch_us(submitted_at) - epoch_us(published_at) AS DOUBLE) / 1000000 AS age_seconds
FROM found WHERE rn = 1
