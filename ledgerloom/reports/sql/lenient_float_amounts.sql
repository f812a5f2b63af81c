WITH stripped AS (
    SELECT id,
           regexp_replace(
               amount, '^[\pZ\t-\r\x1c-\x1f\x85]+|[\pZ\t-\r\x1c-\x1f\x85]+$', '', 'g') AS text
    FROM report_item
)
SELECT id,
       CASE WHEN regexp_full_match(text, '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?')
             AND try_cast(text AS DECIMAL(38, 6)) IS NOT NULL
            THEN try_cast(text AS DOUBLE) END AS value,
       value IS NULL AND text IS NOT NULL AND lower(text) <> 'nan' AS failed
FROM stripped
