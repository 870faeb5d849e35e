-- Weighted index, its level as a plain product of daily factors.
WITH w AS (SELECT DISTINCT Date, Share, Weight FROM share_weights WHERE Weight > 0),
q AS (SELECT CAST(try_strptime(Date, '%Y-%m-%d') AS DATE) AS date, Share, max(CAST(Close AS DECIMAL(18,4))) AS close
      FROM share_quotes
      WHERE CAST(Close AS DECIMAL(18,4)) > 0
        AND CAST(try_strptime(Date, '%Y-%m-%d') AS DATE) IN (SELECT Date FROM share_weights)
      GROUP BY ALL),
r AS (SELECT a.date, a.Share, CAST(a.close AS DOUBLE) / CAST(b.close AS DOUBLE) - 1 AS gain
      FROM q a ASOF JOIN q b ON a.Share = b.Share AND a.date > b.date),
m AS (SELECT r.date, count(*) AS shares, sum(Weight * gain) / sum(Weight) AS move
      FROM r JOIN w ON w.Date = r.date AND w.Share = r.Share GROUP BY r.date)
SELECT a.date, any_value(a.shares) AS shares, any_value(a.move) AS move, 100 * product(1 + b.move) AS level
FROM m a JOIN m b ON b.date <= a.date GROUP BY a.date
