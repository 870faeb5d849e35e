-- Calendar attributes and labels of every distinct report date.
WITH d AS (
  SELECT DISTINCT CASE WHEN regexp_matches(dateRep, '^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$')
              THEN CAST(try_strptime(dateRep, '%d/%m/%Y') AS DATE) END AS date
  FROM case_records)
SELECT date, CAST(year(date) AS INTEGER) AS year, CAST(month(date) AS INTEGER) AS month,
       CAST(dayofyear(date) AS INTEGER) AS day_of_year,
       CAST(strftime(date, '%U') AS INTEGER) AS sunday_week,
       strftime(date, '%d.%m.%Y') AS day_label,
       'KW ' || CAST(CAST(strftime(date, '%U') AS INTEGER) AS VARCHAR) || ' ' || CAST(year(date) AS VARCHAR) AS week_label,
       list_extract(['Januar','Februar','März','April','Mai','Juni','Juli','August','September',
                     'Oktober','November','Dezember'], month(date)) || ' ' || CAST(year(date) AS VARCHAR) AS month_label
FROM d WHERE date IS NOT NULL
