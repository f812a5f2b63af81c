-- uses: accepted
SELECT corp_name, statement_type, year, report_kind, period_end, account_code, currency, amount,
       file_seq, row_no
FROM accepted
WHERE account_code IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY corp_name, statement_type, year, report_kind, period_end, account_code
    ORDER BY received_at DESC, seq DESC) = 1
