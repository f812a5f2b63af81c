-- uses: figures
SELECT corporation, year, quarter_no, scope,
       max(amount) FILTER (account_code = 'std_Cash') AS balance_cash,
       max(amount) FILTER (account_code = 'std_CashAtEnd') AS closing_cash,
       balance_cash - closing_cash AS difference,
       CASE WHEN difference = 0 THEN 'agrees'
            WHEN difference <> 0 THEN 'differs'
            WHEN closing_cash IS NULL THEN 'balance_only'
            ELSE 'flow_only' END AS status
FROM figures
WHERE account_code IN ('std_Cash', 'std_CashAtEnd')
GROUP BY corporation, year, quarter_no, scope
