-- uses: accepted
SELECT corp_name, statement_type, year, report_kind, period_end,
       string_agg(DISTINCT stock_code, ',' ORDER BY stock_code) AS tickers,
       count(DISTINCT sector_code) AS sectors, count(*) AS row_count
FROM accepted
GROUP BY corp_name, statement_type, year, report_kind, period_end
HAVING count(DISTINCT stock_code) > 1
