SELECT * REPLACE (nullif(amount, 'nan') AS amount)
FROM report_item
