-- uses: accepted
WITH claims AS (
    SELECT 'sector_name' AS attribute, sector_code::VARCHAR AS key_value,
           sector_name AS other_value, file_seq, seq
    FROM accepted
    UNION ALL SELECT 'market', stock_code, market, file_seq, seq FROM accepted
    UNION ALL SELECT 'corp_name', stock_code, corp_name, file_seq, seq FROM accepted
), compared AS (
    SELECT *, first(other_value) OVER (PARTITION BY attribute, key_value ORDER BY seq) AS kept_value
    FROM claims
)
SELECT attribute, key_value, other_value, kept_value, count(*) AS row_count,
       min(file_seq) AS first_file_seq
FROM compared
WHERE other_value <> kept_value
GROUP BY ALL
