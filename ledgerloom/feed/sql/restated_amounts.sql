-- uses: versioned
WITH keyed AS (
    SELECT *,
           dense_rank() OVER (
               ORDER BY corp_name, statement_type, year, report_kind, period_end) AS statement_no
    FROM versioned
), versions AS (
    SELECT DISTINCT statement_no, corp_name, statement_type, year, report_kind, period_end,
           version_no, file_seq
    FROM keyed
), amounts AS (
    SELECT statement_no, version_no, account_code, arg_min(amount, row_no) AS amount
    FROM keyed
    WHERE account_code IS NOT NULL AND amount IS NOT NULL
    GROUP BY ALL
), compared AS (
    SELECT statement_no, version_no, account_code,
           earlier.amount AS old_amount, later.amount AS new_amount
    FROM amounts AS later
    FULL JOIN (SELECT * REPLACE (version_no + 1 AS version_no) FROM amounts) AS earlier
         USING (statement_no, version_no, account_code)
)
SELECT corp_name, statement_type, year, report_kind, period_end, version_no::INT AS version_no,
       account_code, file_seq, old_amount, new_amount,
       CASE WHEN old_amount IS NULL THEN 'added'
            WHEN new_amount IS NULL THEN 'removed'
            ELSE 'changed' END AS change
FROM compared
JOIN versions USING (statement_no, version_no)
WHERE version_no > 1 AND old_amount IS DISTINCT FROM new_amount
