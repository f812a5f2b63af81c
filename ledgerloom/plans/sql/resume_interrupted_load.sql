-- uses: accepted
SELECT source_file, year, year < '2022' AS in_first_run, count(*) AS items,
       count(DISTINCT (corp_name, statement_type, report_kind, period_end)) AS reports,
       sum(amount) AS amount_sum
FROM accepted
GROUP BY source_file, year
