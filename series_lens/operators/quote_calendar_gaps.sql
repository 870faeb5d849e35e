-- Missing trading days and quotes off the calendar, by plain comparison of every share with every day.
WITH q AS (SELECT DISTINCT Share AS share, CAST(try_strptime(Date, '%Y-%m-%d') AS DATE) AS date FROM share_quotes
           WHERE try_strptime(Date, '%Y-%m-%d') IS NOT NULL),
t AS (SELECT DISTINCT Date AS date FROM exchange_calendar WHERE Day_Type = 'trading'),
free AS (SELECT s.share, t.date FROM (SELECT DISTINCT share FROM q) s CROSS JOIN t
         WHERE NOT EXISTS (SELECT 1 FROM q WHERE q.share = s.share AND q.date = t.date)),
span AS (SELECT share, min(date) AS a, max(date) AS b FROM q GROUP BY share)
SELECT f.share, f.date, 'missing' AS issue, CAST(NULL AS DATE) AS late_for
FROM free f JOIN span s ON s.share = f.share AND f.date BETWEEN s.a AND s.b
UNION ALL
SELECT q.share, q.date, 'off_calendar',
       (SELECT max(f.date) FROM free f WHERE f.share = q.share AND f.date >= q.date - 7 AND f.date < q.date)
FROM q WHERE q.date NOT IN (SELECT date FROM t)
