-- uses: stored_items
SELECT report,
       arg_min(number, id) FILTER (account_code = 'std_Assets') AS assets,
       arg_min(number, id) FILTER (account_code = 'std_Liabilities') AS liabilities,
       arg_min(number, id) FILTER (account_code = 'std_Equity') AS equity,
       assets - liabilities - equity AS difference,
       CASE WHEN difference = 0 THEN 'balanced'
            WHEN difference <> 0 THEN 'unbalanced'
            ELSE 'incomplete' END AS status
FROM stored_items
WHERE report IS NOT NULL AND account_code IN ('std_Assets', 'std_Liabilities', 'std_Equity')
GROUP BY report
