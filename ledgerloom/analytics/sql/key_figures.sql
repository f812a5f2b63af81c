-- uses: figures
SELECT f.corporation, year, quarter_no, scope, c.name AS corp_name,
       max(amount) FILTER (account_code = 'std_Assets') AS assets,
       max(amount) FILTER (account_code = 'std_Liabilities') AS liabilities,
       max(amount) FILTER (account_code = 'std_Equity') AS equity,
       max(amount) FILTER (account_code = 'std_Revenue') AS revenue,
       max(amount) FILTER (account_code = 'std_OperatingIncome') AS operating_income,
       max(amount) FILTER (account_code = 'std_NetIncome') AS net_income,
       max(amount) FILTER (account_code = 'std_OperatingCashFlow') AS operating_cash_flow
FROM figures AS f
LEFT JOIN corporation AS c ON c.id = f.corporation
WHERE account_code IN ('std_Assets', 'std_Liabilities', 'std_Equity', 'std_Revenue',
                       'std_OperatingIncome', 'std_NetIncome', 'std_OperatingCashFlow')
GROUP BY ALL
