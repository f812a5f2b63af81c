-- uses: figures
WITH flows AS (
    SELECT *, (corporation, scope, account_code) AS account, try_cast(year AS INT) AS year_no
    FROM figures
    WHERE account_code IN (
        'std_Revenue', 'std_OperatingIncome', 'std_NetIncome', 'std_OperatingCashFlow')
)
SELECT f.corporation, f.year, f.quarter_no, f.scope, f.account_code, f.amount AS year_to_date,
       if(f.quarter_no = 1, f.amount, f.amount - q.amount) AS quarter_amount,
       if(f.quarter_no = 4, f.amount, f.amount + a.amount - y.amount) AS trailing_amount
FROM flows AS f
LEFT JOIN flows AS q
  ON q.account = f.account AND q.year_no = f.year_no AND q.quarter_no = f.quarter_no - 1
LEFT JOIN flows AS a
  ON a.account = f.account AND a.year_no = f.year_no - 1 AND a.quarter_no = 4
LEFT JOIN flows AS y
  ON y.account = f.account AND y.year_no = f.year_no - 1 AND y.quarter_no = f.quarter_no
