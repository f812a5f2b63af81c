-- uses: archive_files
WITH counted AS (
    SELECT source_file, count(*) AS lines,
           count(*) FILTER (len(split(line_text, chr(9))) > len(split(first_line, chr(9)))) AS wide
    FROM archive_lines
    JOIN (SELECT source_file, first_line FROM archive_files) USING (source_file)
    GROUP BY source_file
), described AS (
    SELECT *,
           substr(content, length(first_line) + 2) AS body,
           split(regexp_replace(first_line, '^\x{feff}|\r$', '', 'g'), chr(9))[1:13] AS names,
           -- The usual header names by position.
           ['재무제표종류', '종목코드', '회사명', '시장구분', '업종', '업종명', '결산월', '결산기준일',
            '보고서종류', '통화', '항목코드', '항목명', '당기'] AS usual
    FROM archive_files JOIN counted USING (source_file)
)
SELECT source_file, lines,
       CASE WHEN is_selected THEN wide END AS wide_lines,
       CASE WHEN is_selected THEN nullif(concat_ws(',',
                CASE WHEN year IS NULL THEN 'no_year' END,
                CASE WHEN names <> usual THEN 'odd_header' END,
                CASE WHEN wide > 0 THEN 'wide_lines' END,
                CASE WHEN NOT regexp_matches(body, '[^\pZ\t-\r\x1c-\x1f\x85]') THEN 'no_data' END,
                CASE WHEN regexp_full_match(
                         body, '(("([^"]|"")*")?([^"\t\n][^\t\n]*)?[\t\n])*"([^"]|"")*')
                     THEN 'unclosed_quote' END), '')
            ELSE 'not_selected' END AS problems
FROM described
