-- uses: folders
-- Every file of the packed archive with its content, and its place in a load if it is selected.
WITH files AS (
    SELECT source_file,
           CASE WHEN contains(source_file, '/') THEN split_part(source_file, '/', 1) END AS folder,
           nullif(regexp_extract(source_file, '(^|/)([0-9]{4})[^/]*$', 2), '') AS year,
           string_agg(line_text || chr(10), '' ORDER BY line_no) AS content,
           arg_min(line_text, line_no) AS first_line
    FROM archive_lines
    GROUP BY source_file
), ranked AS (
    SELECT *, folder_no IS NOT NULL AND ends_with(source_file, '.txt') AS is_selected
    FROM files
    LEFT JOIN (SELECT unnest(names) AS folder, generate_subscripts(names, 1) AS folder_no
               FROM folders) USING (folder)
)
SELECT *,
       CASE WHEN is_selected
            THEN row_number() OVER (PARTITION BY is_selected ORDER BY folder_no, source_file)
       END AS file_seq
FROM ranked
