-- uses: archive_files
WITH headers AS (
    SELECT *,
           regexp_replace(regexp_replace(first_line, '^\x{feff}', ''), '\r$', '') AS header,
           split(header, chr(9)) AS fields,
           -- The usual header names by position.
           ['재무제표종류', '종목코드', '회사명', '시장구분', '업종', '업종명', '결산월', '결산기준일',
            '보고서종류', '통화', '항목코드', '항목명', '당기'] AS usual
    FROM archive_files
    WHERE is_selected
)
SELECT folder, header,
       len(fields)::INT AS field_count,
       len([i FOR i IN range(1, 14) IF fields[i] IS DISTINCT FROM usual[i]])::INT AS renamed_fields,
       count(*) AS files,
       count(*) FILTER (starts_with(first_line, chr(65279))) AS bom_files,
       count(*) FILTER (ends_with(first_line, chr(13))) AS crlf_files,
       min(source_file) AS first_file
FROM headers
GROUP BY folder, header, fields, usual
