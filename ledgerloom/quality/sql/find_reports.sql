-- uses: accepted
WITH statements AS (
    SELECT DISTINCT corp_name, statement_type, year, report_kind, period_end,
           (SELECT min(id) FROM corporation WHERE name = corp_name) AS corporation_id,
           (SELECT min(id) FROM report_type WHERE name = statement_type) AS report_type_id
    FROM accepted
)
SELECT *,
       (SELECT min(id)
        FROM report AS r
        WHERE r.corporation = corporation_id AND r.report_type = report_type_id AND r.year = s.year
          AND r.quarter IS NOT DISTINCT FROM report_kind
          AND r.date IS NOT DISTINCT FROM period_end) AS report_id
FROM statements AS s
