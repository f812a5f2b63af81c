-- uses: cleaned
SELECT date_trunc('week', received_at)::DATE AS week_start,
       count(*) AS row_count,
       count(DISTINCT file_seq) AS files,
       count(*) FILTER (NOT is_accepted) AS rejected_rows,
       count(*) FILTER (is_accepted AND amount IS NULL) AS missing_amounts,
       count(*) FILTER (
           is_accepted AND regexp_full_match(period_end, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
           AND try_cast(period_end AS DATE) + 120 < received_at::DATE) AS late_rows
FROM cleaned
GROUP BY week_start
