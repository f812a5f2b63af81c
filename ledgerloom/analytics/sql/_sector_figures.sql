-- uses: figures
-- The annual figures of companies on their own, where the company and its sector exist.
SELECT f.*, c.name AS corp_name, s.code AS sector_code
FROM figures AS f
JOIN corporation AS c ON c.id = f.corporation
JOIN sector AS s ON s.id = c.sector
WHERE quarter_no = 4 AND scope = 'separate'
