-- uses: accepted
WITH statements AS (
    SELECT *,
           CASE WHEN regexp_full_match(period_end, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                THEN try_cast(period_end AS DATE) END AS closing_day,
           CASE WHEN regexp_full_match(fiscal_month, '[0-9]{1,2}')
                THEN fiscal_month::INT ELSE 0 END AS month_no,
           list_position(['1분기보고서', '반기보고서', '3분기보고서', '사업보고서'], report_kind) AS quarter_no
    FROM accepted
    QUALIFY row_number() OVER (
        PARTITION BY corp_name, statement_type, year, report_kind, period_end ORDER BY seq) = 1
)
SELECT corp_name, statement_type, year, report_kind, period_end, fiscal_month,
       CASE WHEN period_end IS NULL THEN 'missing_date'
            WHEN closing_day IS NULL THEN 'invalid_date'
            WHEN day(closing_day + 1) <> 1 THEN 'not_month_end'
            WHEN month_no NOT BETWEEN 1 AND 12 OR quarter_no IS NULL THEN 'unknown_calendar'
            WHEN (month_no + 3 * quarter_no - month(closing_day)) % 12 <> 0 THEN 'wrong_month'
       END AS problem
FROM statements
WHERE problem IS NOT NULL
