SELECT * REPLACE (nullif(date, 'nan') AS date)
FROM report
