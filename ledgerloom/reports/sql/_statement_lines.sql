-- Each item once per ticker of its report's company.
SELECT c.name AS corp_name, m.name AS market, r.year, r.quarter, t.name, r.date,
       i.account_code, i.account_name, i.amount
FROM report_item AS i
JOIN report AS r ON r.id = i.report
JOIN report_type AS t ON t.id = r.report_type
JOIN corporation AS c ON c.id = r.corporation
JOIN stock_code AS listing ON listing.corporation = c.id
JOIN market AS m ON m.id = listing.market
WHERE c.sector IN (SELECT id FROM sector)
