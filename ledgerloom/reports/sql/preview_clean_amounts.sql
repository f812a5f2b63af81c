SELECT id, CASE WHEN amount <> 'nan' THEN amount END AS amount
FROM report_item
