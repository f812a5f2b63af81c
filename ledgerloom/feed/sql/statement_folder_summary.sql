-- uses: archive_rows
SELECT folder, min(file_seq) AS first_file_seq, count(*) AS files,
       sum(strlen(content))::BIGINT AS size_bytes, coalesce(sum(row_count), 0)::BIGINT AS records
FROM archive_files
LEFT JOIN (SELECT file_seq, count(*) AS row_count FROM archive_rows GROUP BY ALL) USING (file_seq)
WHERE is_selected
GROUP BY folder
