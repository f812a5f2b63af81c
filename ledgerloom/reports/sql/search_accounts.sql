SELECT i.id AS item_id, account_code, account_name, amount, year, quarter, c.name AS corp_name
FROM report_item AS i
LEFT JOIN report AS r ON r.id = i.report
LEFT JOIN corporation AS c ON c.id = r.corporation
WHERE translate(account_code, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')
      LIKE 'std_%cash%flow'
