-- uses: accepted, stored_items
WITH matched AS (
    SELECT r.id AS report_id, a.*
    FROM report AS r
    JOIN corporation AS c ON c.id = r.corporation
    JOIN report_type AS t ON t.id = r.report_type
    JOIN accepted AS a
      ON a.corp_name = c.name AND a.statement_type = t.name AND a.year = r.year
     AND a.report_kind IS NOT DISTINCT FROM r.quarter AND a.period_end IS NOT DISTINCT FROM r.date
), filed AS (
    SELECT report_id, account_code, last(amount ORDER BY received_at, seq) AS feed_amount
    FROM matched
    WHERE account_code <> 'nan' AND amount IS NOT NULL
    GROUP BY report_id, account_code
), held AS (
    SELECT report AS report_id, account_code, arg_min(number, id) AS stored_amount
    FROM stored_items
    WHERE account_code <> 'nan' AND number IS NOT NULL AND report IN (SELECT report_id FROM matched)
    GROUP BY ALL
)
SELECT report_id, account_code, stored_amount, feed_amount,
       CASE WHEN stored_amount = feed_amount THEN 'same'
            WHEN stored_amount <> feed_amount THEN 'changed'
            WHEN feed_amount IS NULL THEN 'stored_only'
            ELSE 'feed_only' END AS status
FROM held
FULL JOIN filed USING (report_id, account_code)
