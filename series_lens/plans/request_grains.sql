-- Report grain of every request with both dates, by both month-gap rules.
SELECT request_id,
       CASE WHEN (year(end_date) - year(start_date)) + (month(end_date) - month(start_date)) > 4 THEN 'month'
            WHEN end_date - start_date >= 28 THEN 'week' ELSE 'day' END AS grain,
       CASE WHEN 12 * (year(end_date) - year(start_date)) + (month(end_date) - month(start_date)) > 4 THEN 'month'
            WHEN end_date - start_date >= 28 THEN 'week' ELSE 'day' END AS grain_true_months
FROM report_requests WHERE start_date IS NOT NULL AND end_date IS NOT NULL
