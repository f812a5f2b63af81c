SELECT *
FROM (VALUES
    ('market', 'unique', 'id', true, (SELECT count(*) - count(DISTINCT [id]) FROM market)),
    ('market', 'unique', 'name', true, (SELECT count(*) - count(DISTINCT [name]) FROM market)),
    ('market', 'not_null', 'name', true, (SELECT count(*) FROM market WHERE name IS NULL)),
    ('sector', 'unique', 'id', true, (SELECT count(*) - count(DISTINCT [id]) FROM sector)),
    ('sector', 'unique', 'code', true, (SELECT count(*) - count(DISTINCT [code]) FROM sector)),
    ('sector', 'not_null', 'code', true, (SELECT count(*) FROM sector WHERE code IS NULL)),
    ('sector', 'not_null', 'name', true, (SELECT count(*) FROM sector WHERE name IS NULL)),
    ('report_type', 'unique', 'id', true,
     (SELECT count(*) - count(DISTINCT [id]) FROM report_type)),
    ('report_type', 'unique', 'name', false,
     (SELECT count(*) - count(DISTINCT [name]) FROM report_type)),
    ('corporation', 'unique', 'id', true,
     (SELECT count(*) - count(DISTINCT [id]) FROM corporation)),
    ('corporation', 'unique', 'name,sector', false,
     (SELECT count(*) - count(DISTINCT (name, sector)) FROM corporation)),
    ('stock_code', 'unique', 'id', true, (SELECT count(*) - count(DISTINCT [id]) FROM stock_code)),
    ('stock_code', 'unique', 'code', true,
     (SELECT count(*) - count(DISTINCT [code]) FROM stock_code)),
    ('stock_code', 'not_null', 'market', true,
     (SELECT count(*) FROM stock_code WHERE market IS NULL)),
    ('stock_code', 'not_null', 'code', true, (SELECT count(*) FROM stock_code WHERE code IS NULL)),
    ('stock_code', 'not_null', 'corporation', true,
     (SELECT count(*) FROM stock_code WHERE corporation IS NULL)),
    ('report', 'unique', 'id', true, (SELECT count(*) - count(DISTINCT [id]) FROM report)),
    ('report', 'unique', 'quarter,year,corporation,report_type,date', false,
     (SELECT count(*) - count(DISTINCT (quarter, year, corporation, report_type, date))
      FROM report)),
    ('report_item', 'unique', 'id', true,
     (SELECT count(*) - count(DISTINCT [id]) FROM report_item))
) AS rules (table_name, rule, rule_columns, declared, violations)
