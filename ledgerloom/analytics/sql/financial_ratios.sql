-- uses: figures
WITH annual AS (
    SELECT corporation, year, scope, map(list(account_code), list(amount::DOUBLE)) AS figure
    FROM figures
    WHERE quarter_no = 4
    GROUP BY ALL
), terms AS (
    SELECT a.*,
           a.figure['std_Revenue'] AS revenue,
           a.figure['std_Equity'] AS equity,
           a.figure['std_CurrentLiabilities'] AS due,
           (a.figure['std_Equity'] + earlier.figure['std_Equity']) / 2 AS mean_equity
    FROM annual AS a
    LEFT JOIN annual AS earlier
      ON earlier.corporation = a.corporation AND earlier.scope = a.scope
     AND try_cast(earlier.year AS INT) = try_cast(a.year AS INT) - 1
)
SELECT corporation, year, scope,
       if(revenue > 0, figure['std_OperatingIncome'] / revenue, NULL) AS operating_margin,
       if(revenue > 0, figure['std_NetIncome'] / revenue, NULL) AS net_margin,
       if(equity > 0, figure['std_Liabilities'] / equity, NULL) AS debt_to_equity,
       if(due > 0, figure['std_CurrentAssets'] / due, NULL) AS current_ratio,
       if(mean_equity > 0, figure['std_NetIncome'] / mean_equity, NULL) AS return_on_equity
FROM terms
WHERE figure['std_Assets'] IS NOT NULL
