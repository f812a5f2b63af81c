-- uses: cleaned
SELECT file_seq, row_no, year, statement_type, stock_code, corp_name, market, sector_code,
       sector_name, fiscal_month, period_end, report_kind, currency, account_code, account_name,
       amount, amount_raw, is_accepted
FROM cleaned
