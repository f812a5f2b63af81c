-- uses: archive_rows as filing_rows, accepted, table_counts
WITH loaded AS (
    SELECT count(DISTINCT a.market) AS market,
           count(DISTINCT sector_code) AS sector,
           count(DISTINCT statement_type) AS report_type,
           count(DISTINCT (corp_name, sector_code)) AS corporation,
           count(DISTINCT a.stock_code) AS stock_code,
           count(DISTINCT (corp_name, statement_type, year, report_kind, period_end)) AS report,
           count(*) AS report_item
    FROM accepted AS a
)
SELECT table_name, row_count AS rows_before, 0::BIGINT AS rows_after_reset, rows_after_load
FROM table_counts
JOIN (UNPIVOT loaded ON COLUMNS(*) INTO NAME table_name VALUE rows_after_load) USING (table_name)
