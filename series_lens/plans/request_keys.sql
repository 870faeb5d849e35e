-- Canonical identity of every valid request.
SELECT request_id,
       CAST(year(start_date) AS VARCHAR) || '-' || CAST(month(start_date) AS VARCHAR) || '-' || CAST(day(start_date) AS VARCHAR)
       || '/' || CAST(year(end_date) AS VARCHAR) || '-' || CAST(month(end_date) AS VARCHAR) || '-' || CAST(day(end_date) AS VARCHAR)
       || '/' || COALESCE(measure, 'deaths') || CASE WHEN relative THEN '_rel_diff' ELSE '' END
       || '/' || array_to_string(list_sort(list_distinct(entities)), ',')
       || '/' || CASE WHEN (year(end_date) - year(start_date)) + (month(end_date) - month(start_date)) > 4 THEN 'month'
                      WHEN end_date - start_date >= 28 THEN 'week' ELSE 'day' END AS request_key
FROM report_requests
WHERE start_date IS NOT NULL AND end_date IS NOT NULL AND len(entities) > 0
