-- uses: accepted
SELECT DISTINCT corp_name, statement_type, year, report_kind, period_end, currency, account_code,
       account_name, amount
FROM accepted
