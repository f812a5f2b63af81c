-- uses: archive_records
-- The records of the selected files, in the shape of the filing rows.
SELECT file_seq, row_no, source_file, NULL::TIMESTAMP AS received_at,
       cell[1] AS statement_type, cell[2] AS stock_code, cell[3] AS corp_name, cell[4] AS market,
       cell[5] AS sector_code, cell[6] AS sector_name, cell[7] AS fiscal_month,
       cell[8] AS period_end, cell[9] AS report_kind, cell[10] AS currency,
       cell[11] AS account_code, cell[12] AS account_name, cell[13] AS amount
FROM archive_records
