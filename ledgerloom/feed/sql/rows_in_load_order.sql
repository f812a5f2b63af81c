SELECT file_seq, row_no, source_file, row_number() OVER (ORDER BY file_seq, row_no) AS position
FROM filing_rows
