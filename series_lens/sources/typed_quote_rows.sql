-- Every landed quote's date, symbol, open and close as exact decimals.
SELECT CASE WHEN regexp_matches("Date", '^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}$')
            THEN CAST(try_strptime("Date", '%Y-%m-%d') AS DATE) END AS date,
       Share AS share, CAST("Open" AS DECIMAL(18,4)) AS open, CAST("Close" AS DECIMAL(18,4)) AS close
FROM share_quotes
