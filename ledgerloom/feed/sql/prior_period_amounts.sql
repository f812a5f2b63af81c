-- uses: archive_files, archive_records, archive_rows as filing_rows, accepted
WITH fields AS (
    SELECT source_file, row_no, generate_subscripts(cell, 1)::INT AS field_no, unnest(cell) AS text
    FROM archive_records
), headed AS (
    SELECT fields.*, split(regexp_replace(first_line, '\r$', ''), chr(9))[field_no] AS heading
    FROM fields JOIN archive_files USING (source_file)
    WHERE field_no > 13
), further AS (
    SELECT source_file, row_no, field_no,
           CASE WHEN COLUMNS(['heading', 'text']) NOT IN (
                    '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND',
                    '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')
                THEN nullif(regexp_replace(
                    COLUMNS(['heading', 'text']),
                    '^[\pZ\t-\r\x1c-\x1f\x85]+|[\pZ\t-\r\x1c-\x1f\x85]+$', '', 'g'), '')
           END AS "\0"
    FROM headed
)
SELECT source_file, row_no, field_no, heading, corp_name, statement_type, year, report_kind,
       currency, account_code, accepted.amount AS current_amount, number AS amount,
       CASE WHEN number IS NULL THEN text END AS amount_raw
FROM (
    SELECT *,
           CASE WHEN regexp_full_match(text, '[+-]?[0-9]+(,[0-9]+)*(\.[0-9]+)?([eE][+-]?[0-9]+)?')
                THEN try_cast(replace(text, ',', '') AS DECIMAL(38, 6)) END AS number
    FROM further)
JOIN accepted USING (source_file, row_no)
WHERE heading IS NOT NULL AND text IS NOT NULL
