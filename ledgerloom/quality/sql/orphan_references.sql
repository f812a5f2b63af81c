SELECT *
FROM (
    SELECT 'corporation' AS table_name, 'sector' AS column_name, id, sector AS missing_id
    FROM corporation WHERE sector NOT IN (SELECT id FROM sector)
    UNION ALL
    SELECT 'stock_code', 'market', id, market
    FROM stock_code WHERE market NOT IN (SELECT id FROM market)
    UNION ALL
    SELECT 'stock_code', 'corporation', id, corporation
    FROM stock_code WHERE corporation NOT IN (SELECT id FROM corporation)
    UNION ALL
    SELECT 'report', 'corporation', id, corporation
    FROM report WHERE corporation NOT IN (SELECT id FROM corporation)
    UNION ALL
    SELECT 'report', 'report_type', id, report_type
    FROM report WHERE report_type NOT IN (SELECT id FROM report_type)
    UNION ALL
    SELECT 'report_item', 'report', id, report
    FROM report_item WHERE report NOT IN (SELECT id FROM report)
)
WHERE missing_id IS NOT NULL
