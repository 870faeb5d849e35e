-- Rejection reason of every request, NULL when usable.
SELECT request_id,
       CASE WHEN start_date IS NULL OR end_date IS NULL THEN 'missing_dates'
            WHEN entities IS NULL OR len(entities) = 0 THEN 'no_entities' END AS reject_reason
FROM report_requests
