-- uses: accepted, markets_after, sectors_after, corporations_after
WITH first_rows AS (
    SELECT *, (SELECT min(id) FROM sectors_after WHERE code = sector_code) AS sector_id
    FROM accepted
    WHERE stock_code NOT IN (SELECT code FROM stock_code)
    QUALIFY row_number() OVER (PARTITION BY stock_code ORDER BY seq) = 1
)
SELECT *, false AS is_new FROM stock_code
UNION ALL
SELECT (SELECT coalesce(max(id), 0) FROM stock_code) + row_number() OVER (ORDER BY seq),
       (SELECT min(id) FROM markets_after WHERE name = market),
       stock_code,
       (SELECT min(id) FROM corporations_after WHERE name = corp_name AND sector = sector_id),
       '', true
FROM first_rows
