-- uses: cleaned
SELECT file_seq, row_no, source_file, corp_name, account_code, amount_raw
FROM cleaned
WHERE amount_raw IS NOT NULL
