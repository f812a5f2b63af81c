SELECT id, report,
       min(id) OVER (PARTITION BY report, currency, account_code, account_name, amount) AS kept_id
FROM report_item
WHERE report IS NOT NULL
QUALIFY id <> kept_id
