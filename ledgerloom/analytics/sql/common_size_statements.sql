-- uses: stored_items
WITH lines AS (
    SELECT i.*,
           CASE WHEN contains(t.name, '재무상태표') THEN 'std_Assets'
                WHEN contains(t.name, '손익계산서') THEN 'std_Revenue' END AS base_code
    FROM stored_items AS i
    JOIN report AS r ON r.id = i.report
    JOIN report_type AS t ON t.id = r.report_type
    WHERE number IS NOT NULL AND base_code IS NOT NULL
)
SELECT id AS item_id, report, account_code, number AS amount,
       arg_min(number, id) FILTER (account_code = base_code) OVER (
           PARTITION BY report, currency) AS base_amount,
       if(base_amount > 0, number::DOUBLE / base_amount::DOUBLE, NULL) AS share
FROM lines
