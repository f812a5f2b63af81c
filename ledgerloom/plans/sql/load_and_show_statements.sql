-- uses: archive_rows as filing_rows, accepted
WITH owners AS (
    SELECT corp_name, arg_min(sector_code, seq) AS sector_code FROM accepted GROUP BY corp_name
), listings AS (
    SELECT corp_name, sector_code, market FROM accepted
    QUALIFY row_number() OVER (PARTITION BY stock_code ORDER BY seq) = 1
)
SELECT corp_name, listed.market, year, report_kind AS quarter, statement_type AS name,
       period_end AS date, account_code, account_name,
       coalesce(rtrim(rtrim(amount::VARCHAR, '0'), '.'), amount_raw) AS amount
FROM accepted
JOIN (SELECT corp_name, market FROM owners JOIN listings USING (corp_name, sector_code)) AS listed
    USING (corp_name)
