-- uses: cleaned
SELECT file_seq, row_no, raw.source_file, raw.corp_name, reasons
FROM filing_rows AS raw
JOIN cleaned USING (file_seq, row_no)
WHERE NOT is_accepted
