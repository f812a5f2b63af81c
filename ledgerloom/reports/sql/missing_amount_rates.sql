-- uses: stored_items
SELECT r.year, t.name AS statement_type,
       count(*) AS items,
       count(number) AS numeric_items,
       count(*) FILTER (amount IS NULL) AS null_items,
       count(*) FILTER (amount = 'nan') AS nan_items,
       count(*) FILTER (amount <> 'nan' AND number IS NULL) AS other_items,
       (null_items + nan_items) / items AS missing_share
FROM stored_items AS i
LEFT JOIN report AS r ON r.id = i.report
LEFT JOIN report_type AS t ON t.id = r.report_type
GROUP BY r.year, t.name
