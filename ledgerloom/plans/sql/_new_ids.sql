-- uses: stock_codes_after, reports_after
-- The id of every row that a load adds, with its table.
SELECT 'market' AS table_name, id FROM markets_after WHERE is_new
UNION ALL SELECT 'sector', id FROM sectors_after WHERE is_new
UNION ALL SELECT 'report_type', id FROM report_types_after WHERE is_new
UNION ALL SELECT 'corporation', id FROM corporations_after WHERE is_new
UNION ALL SELECT 'stock_code', id FROM stock_codes_after WHERE is_new
UNION ALL SELECT 'report', id FROM reports_after WHERE is_new
UNION ALL SELECT 'report_item', (SELECT coalesce(max(id), 0) FROM report_item) + seq FROM accepted
