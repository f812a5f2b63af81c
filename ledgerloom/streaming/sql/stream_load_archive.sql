-- uses: archive_rows as filing_rows, accepted
SELECT corp_name, statement_type, year, report_kind AS quarter, period_end AS date,
       count(DISTINCT source_file) AS files, count(*) AS items, sum(amount) AS amount_sum
FROM accepted
GROUP BY corp_name, statement_type, year, report_kind, period_end
