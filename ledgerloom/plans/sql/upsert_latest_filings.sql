-- uses: versioned
SELECT file_seq, row_no, corp_name, statement_type, year, report_kind, period_end, account_code,
       amount,
       max(version_no) OVER (
           PARTITION BY corp_name, statement_type, year, report_kind, period_end) AS versions
FROM versioned
QUALIFY version_no = versions
