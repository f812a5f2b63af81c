-- uses: stored_items, dated_reports
-- The first stored amount in won per company, period, scope and account.
SELECT corporation, year, quarter_no,
       if(contains(t.name, '연결'), 'consolidated', 'separate') AS scope,
       account_code, arg_min(number, i.id) AS amount
FROM stored_items AS i
JOIN dated_reports AS r ON r.id = i.report
JOIN report_type AS t ON t.id = r.report_type
WHERE currency = 'KRW' AND number IS NOT NULL AND t.name IS NOT NULL AND account_code <> 'nan'
GROUP BY ALL
