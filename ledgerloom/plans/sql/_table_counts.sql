-- The size and the highest id of each stored table.
SELECT 'market' AS table_name, count(*) AS row_count, max(id) AS max_id FROM market
UNION ALL SELECT 'sector', count(*), max(id) FROM sector
UNION ALL SELECT 'report_type', count(*), max(id) FROM report_type
UNION ALL SELECT 'corporation', count(*), max(id) FROM corporation
UNION ALL SELECT 'stock_code', count(*), max(id) FROM stock_code
UNION ALL SELECT 'report', count(*), max(id) FROM report
UNION ALL SELECT 'report_item', count(*), max(id) FROM report_item
