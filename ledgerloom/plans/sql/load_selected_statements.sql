-- uses: equity_folders as folders, archive_rows as filing_rows, accepted
SELECT row_number() OVER (ORDER BY min(seq)) AS report_id, corp_name, statement_type, year,
       report_kind AS quarter, period_end AS date, count(*) AS items, sum(amount) AS amount_sum
FROM accepted
GROUP BY corp_name, statement_type, year, report_kind, period_end
