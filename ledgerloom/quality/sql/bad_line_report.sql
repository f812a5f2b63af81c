-- uses: archive_files
SELECT source_file, line_no,
       len(split(first_line, chr(9)))::INT AS header_fields,
       len(split(line_text, chr(9)))::INT AS line_fields,
       line_text
FROM archive_lines
JOIN archive_files USING (source_file)
WHERE is_selected AND line_fields > header_fields
