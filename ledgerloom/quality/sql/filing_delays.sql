-- uses: versioned
WITH statements AS (
    SELECT corp_name, max(version_no) AS versions,
           CASE WHEN regexp_full_match(period_end, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                THEN min(received_at)::DATE - try_cast(period_end AS DATE) END AS delay
    FROM versioned
    GROUP BY corp_name, statement_type, year, report_kind, period_end
)
SELECT corp_name, count(*) AS statements,
       count(*) FILTER (delay > 120) AS late,
       count(*) FILTER (versions > 1) AS reissued,
       avg(delay) AS mean_days,
       max(delay)::INT AS most_days
FROM statements
GROUP BY corp_name
