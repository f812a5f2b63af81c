-- uses: figures
WITH flows AS (
    SELECT corporation, year, quarter_no, scope, map(list(account_code), list(amount)) AS figure
    FROM figures
    WHERE account_code IN ('std_CashAtStart', 'std_OperatingCashFlow', 'std_InvestingCashFlow',
                           'std_FinancingCashFlow', 'std_NetCashChange', 'std_CashAtEnd')
    GROUP BY ALL
)
SELECT f.corporation, f.year, f.quarter_no, f.scope,
       f.figure['std_CashAtStart'] AS opening_cash,
       f.figure['std_NetCashChange'] AS net_change,
       f.figure['std_CashAtEnd'] AS closing_cash,
       opening_cash - earlier.figure['std_CashAtEnd'] AS opening_gap,
       net_change - f.figure['std_OperatingCashFlow'] - f.figure['std_InvestingCashFlow']
                  - f.figure['std_FinancingCashFlow'] AS activity_gap,
       closing_cash - opening_cash - net_change AS closing_gap
FROM flows AS f
LEFT JOIN flows AS earlier
  ON earlier.corporation = f.corporation AND earlier.scope = f.scope AND earlier.quarter_no = 4
 AND try_cast(earlier.year AS INT) = try_cast(f.year AS INT) - 1
