-- The annual reports for 2019, with the names of their company and type.
SELECT r.id AS report_id, c.name AS corp_name, t.name AS statement_type, year, quarter, date
FROM report AS r
JOIN corporation AS c ON c.id = r.corporation
JOIN report_type AS t ON t.id = r.report_type
WHERE year = '2019' AND quarter = '사업보고서'
