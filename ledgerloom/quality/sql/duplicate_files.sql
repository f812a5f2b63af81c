WITH files AS (
    SELECT file_seq, count(*) AS row_count,
           list([statement_type, stock_code, corp_name, market, sector_code, sector_name,
                 fiscal_month, period_end, report_kind, currency, account_code, account_name,
                 amount] ORDER BY row_no) AS content
    FROM filing_rows
    GROUP BY file_seq
)
SELECT file_seq, min(file_seq) OVER (PARTITION BY content) AS original_file_seq, row_count
FROM files
QUALIFY file_seq > original_file_seq
