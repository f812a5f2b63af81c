SELECT account_name, replace(account_name, '(손실)', '') AS new_name, count(*) AS items
FROM report_item
WHERE new_name <> account_name
GROUP BY account_name
