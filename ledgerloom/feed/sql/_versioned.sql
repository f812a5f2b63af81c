-- uses: accepted
-- The accepted rows, each with the number of its version of the statement.
SELECT *,
       dense_rank() OVER (
           PARTITION BY corp_name, statement_type, year, report_kind, period_end
           ORDER BY received_at, file_seq) AS version_no
FROM accepted
