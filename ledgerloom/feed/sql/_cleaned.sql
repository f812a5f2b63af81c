-- Every filing row with its cleaned values.
WITH stripped AS (
    SELECT file_seq, row_no, source_file, received_at,
           length(regexp_extract(f.account_name, '^[\pZ\t-\r\x1c-\x1f\x85]*')) AS indent,
           CASE WHEN COLUMNS(* EXCLUDE (file_seq, row_no, source_file, received_at)) NOT IN (
                    '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND',
                    '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')
                THEN nullif(regexp_replace(
                    COLUMNS(* EXCLUDE (file_seq, row_no, source_file, received_at)),
                    '^[\pZ\t-\r\x1c-\x1f\x85]+|[\pZ\t-\r\x1c-\x1f\x85]+$', '', 'g'), '')
           END AS "\0"
    FROM filing_rows AS f
), typed AS (
    SELECT * REPLACE (
               stock_code[2:-2] AS stock_code,
               CASE WHEN regexp_full_match(sector_code, '[0-9]{1,18}')
                    THEN sector_code::BIGINT END AS sector_code,
               CASE WHEN regexp_full_match(
                        amount, '[+-]?[0-9]+(,[0-9]+)*(\.[0-9]+)?([eE][+-]?[0-9]+)?')
                    THEN try_cast(replace(amount, ',', '') AS DECIMAL(38, 6)) END AS amount),
           stripped.amount AS amount_text,
           nullif(regexp_extract(source_file, '(^|/)([0-9]{4})[^/]*$', 2), '') AS year
    FROM stripped
), checked AS (
    SELECT *,
           concat_ws(',',
               CASE WHEN year IS NULL THEN 'year' END,
               CASE WHEN statement_type IS NULL THEN 'statement_type' END,
               CASE WHEN stock_code IS NULL THEN 'stock_code' END,
               CASE WHEN corp_name IS NULL THEN 'corp_name' END,
               CASE WHEN market IS NULL THEN 'market' END,
               CASE WHEN sector_code IS NULL THEN 'sector_code' END,
               CASE WHEN sector_name IS NULL THEN 'sector_name' END) AS reasons
    FROM typed
)
SELECT *,
       CASE WHEN amount IS NULL THEN amount_text END AS amount_raw,
       reasons = '' AS is_accepted
FROM checked
