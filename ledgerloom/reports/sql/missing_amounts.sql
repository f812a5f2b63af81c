SELECT id, report, account_code, amount
FROM report_item
WHERE amount IS NULL
