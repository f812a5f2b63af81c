-- uses: accepted
WITH unseen AS (
    SELECT 'market' AS table_name, a.market AS value, file_seq
    FROM accepted AS a ANTI JOIN market AS m ON m.name = a.market
    UNION ALL
    SELECT 'sector', sector_code::VARCHAR, file_seq
    FROM accepted ANTI JOIN sector ON code = sector_code
    UNION ALL
    SELECT 'report_type', statement_type, file_seq
    FROM accepted ANTI JOIN report_type ON name = statement_type
    UNION ALL
    SELECT 'corporation', corp_name, file_seq
    FROM accepted ANTI JOIN corporation ON name = corp_name
    UNION ALL
    SELECT 'stock_code', a.stock_code, file_seq
    FROM accepted AS a ANTI JOIN stock_code AS s ON s.code = a.stock_code
)
SELECT table_name, value, count(*) AS row_count, min(file_seq) AS first_file_seq
FROM unseen
GROUP BY ALL
