SELECT 'market' AS table_name, 'id,name,description' AS column_names, count(*) AS row_count,
       false AS created
FROM market
UNION ALL SELECT 'sector', 'id,code,name', count(*), false FROM sector
UNION ALL SELECT 'report_type', 'id,name,description', count(*), false FROM report_type
UNION ALL SELECT 'corporation', 'id,name,sector,description', 0, true
UNION ALL SELECT 'stock_code', 'id,market,code,corporation,description', 0, true
UNION ALL SELECT 'report', 'id,quarter,year,description,corporation,report_type,date', 0, true
UNION ALL
SELECT 'report_item', 'id,currency,account_code,account_name,amount,description,report', 0, true
