-- uses: archive_files
SELECT source_file, folder, is_selected, year, strlen(content) AS size_bytes,
       file_seq AS load_position
FROM archive_files
