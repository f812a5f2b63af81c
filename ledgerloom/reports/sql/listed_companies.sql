SELECT id AS corporation, sector, name AS corp_name
FROM corporation
WHERE sector IN (SELECT id FROM sector)
  AND id IN (SELECT s.corporation FROM stock_code AS s JOIN market AS m ON m.id = s.market)
