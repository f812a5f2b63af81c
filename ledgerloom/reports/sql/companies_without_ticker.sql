SELECT c.id AS corporation, c.name AS corp_name,
       count(DISTINCT r.id) AS reports, count(i.id) AS items,
       EXISTS (
           FROM corporation AS namesake
           JOIN stock_code AS listing ON listing.corporation = namesake.id
           WHERE namesake.name = c.name) AS name_has_ticker
FROM corporation AS c
JOIN report AS r ON r.corporation = c.id
LEFT JOIN report_item AS i ON i.report = r.id
WHERE c.id NOT IN (SELECT corporation FROM stock_code)
GROUP BY c.id, c.name
