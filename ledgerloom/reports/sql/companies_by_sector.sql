SELECT s.name AS sector_name, c.name AS corp_name
FROM sector AS s
JOIN corporation AS c ON c.sector = s.id
ORDER BY sector_name
