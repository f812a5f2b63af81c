-- Every distinct raw value of every cell, with its number of rows.
SELECT column_name, value, count(*) AS row_count
FROM filing_rows UNPIVOT INCLUDE NULLS (value FOR column_name IN (
    statement_type, stock_code, corp_name, market, sector_code, sector_name, fiscal_month,
    period_end, report_kind, currency, account_code, account_name, amount))
GROUP BY ALL
