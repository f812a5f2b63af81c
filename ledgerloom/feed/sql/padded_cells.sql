-- uses: cells
SELECT column_name, value,
       regexp_replace(
           value, '^[\pZ\t-\r\x1c-\x1f\x85]+|[\pZ\t-\r\x1c-\x1f\x85]+$', '', 'g') AS stripped,
       row_count
FROM cells
WHERE stripped <> value
