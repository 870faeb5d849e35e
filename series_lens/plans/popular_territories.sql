-- Number of valid requests naming each distinct name.
WITH v AS (SELECT request_id, entities FROM report_requests
           WHERE start_date IS NOT NULL AND end_date IS NOT NULL AND len(entities) > 0),
n AS (SELECT DISTINCT request_id, unnest(entities) AS name FROM v)
SELECT name, COUNT(*) AS requests FROM n WHERE name IS NOT NULL GROUP BY name
