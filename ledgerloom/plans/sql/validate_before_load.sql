-- uses: archive_rows as filing_rows, cleaned
SELECT f.source_file, f.year,
       count(row_no) AS records,
       count(*) FILTER (is_accepted) AS accepted,
       count(*) FILTER (NOT is_accepted) AS rejected,
       min(row_no) FILTER (NOT is_accepted) AS first_rejected_row,
       if(EXISTS (FROM cleaned WHERE NOT is_accepted), 0, count(row_no)) AS items_stored
FROM archive_files AS f
LEFT JOIN cleaned USING (file_seq)
WHERE is_selected
GROUP BY f.source_file, f.year
