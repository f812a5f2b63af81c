SELECT year, quarter, count(DISTINCT r.id) AS reports, count(DISTINCT c.name) AS companies,
       count(i.id) AS items
FROM report AS r
LEFT JOIN corporation AS c ON c.id = r.corporation
LEFT JOIN report_item AS i ON i.report = r.id
GROUP BY ALL
