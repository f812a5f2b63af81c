-- uses: archive_rows
SELECT source_file, row_no, * EXCLUDE (file_seq, row_no, source_file, received_at)
FROM archive_rows
