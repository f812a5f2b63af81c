-- uses: archive_rows as filing_rows, accepted
WITH companies AS (
    SELECT corp_name, sector_code, row_number() OVER (ORDER BY min(seq)) AS corporation_id
    FROM accepted
    GROUP BY corp_name, sector_code
), report_owners AS (
    SELECT * FROM companies
    QUALIFY row_number() OVER (PARTITION BY corp_name ORDER BY corporation_id) = 1
), listings AS (
    SELECT corp_name, sector_code FROM accepted
    QUALIFY row_number() OVER (PARTITION BY stock_code ORDER BY seq) = 1
), sectors AS (
    SELECT sector_code, arg_min(sector_name, seq) AS sector_name FROM accepted GROUP BY sector_code
), items AS (
    SELECT * EXCLUDE (sector_code, sector_name),
           min(seq) OVER (
               PARTITION BY corp_name, statement_type, year, report_kind, period_end) AS first_seq
    FROM accepted
)
SELECT seq AS item_id, source_file, row_no, dense_rank() OVER (ORDER BY first_seq) AS report_id,
       corporation_id, corp_name, sector_code, sector_name,
       (SELECT count(*)
        FROM listings AS l
        WHERE l.corp_name = o.corp_name AND l.sector_code = o.sector_code) AS tickers,
       statement_type, year, report_kind AS quarter, period_end AS date,
       currency, account_code, account_name, amount
FROM items
JOIN report_owners AS o USING (corp_name)
JOIN sectors USING (sector_code)
