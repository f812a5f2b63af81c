-- uses: archive_files
-- The records of the selected files, each with all its fields.
WITH fields AS (
    SELECT file_seq, source_file,
           regexp_extract_all(
               regexp_replace(content, '^\x{feff}', ''),
               '(?:"(?:[^"]|"")*")?[^\t\n]*[\t\n]') AS texts
    FROM archive_files
    WHERE is_selected
), listed AS (
    SELECT file_seq, source_file, unnest(texts) AS text, generate_subscripts(texts, 1) AS field_no
    FROM fields
), placed AS (
    SELECT file_seq, source_file, field_no,
           regexp_replace(text, '(\t|\r?\n)$', '') AS field,
           count(*) FILTER (ends_with(text, chr(10))) OVER (
               PARTITION BY file_seq ORDER BY field_no
               ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS record_no
    FROM listed
), records AS (
    SELECT file_seq, source_file, record_no,
           list(nullif(if(field ^@ '"', replace(field[2:-2], '""', '"'), field), '')
                ORDER BY field_no) AS cell
    FROM placed
    WHERE record_no > 0
    GROUP BY file_seq, source_file, record_no
)
SELECT file_seq, row_number() OVER (PARTITION BY file_seq ORDER BY record_no) AS row_no,
       source_file, cell
FROM records
WHERE regexp_matches(array_to_string(cell[1:13], ''), '[^\pZ\t-\r\x1c-\x1f\x85]')
