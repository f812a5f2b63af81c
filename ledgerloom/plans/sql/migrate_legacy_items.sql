-- uses: stored_items
SELECT i.id, i.report, r.year,
       nullif(currency, 'nan') AS currency,
       nullif(account_code, 'nan') AS account_code,
       nullif(account_name, 'nan') AS account_name,
       number AS amount,
       CASE WHEN number IS NULL THEN nullif(i.amount, 'nan') END AS amount_raw
FROM stored_items AS i
LEFT JOIN report AS r ON r.id = i.report
