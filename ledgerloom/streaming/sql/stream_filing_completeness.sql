-- uses: accepted
WITH arrivals AS (
    SELECT corp_name, year, report_kind, received_at::DATE AS received_on,
           if(contains(statement_type, '연결'), 'consolidated', 'separate') AS scope,
           CASE WHEN contains(statement_type, '재무상태표') THEN 'balance'
                WHEN contains(statement_type, '손익계산서') THEN 'income'
                WHEN contains(statement_type, '현금흐름표') THEN 'cash_flow' END AS kind
    FROM accepted
)
SELECT corp_name, year, report_kind, scope,
       min(received_on) FILTER (kind = 'balance') AS balance_on,
       min(received_on) FILTER (kind = 'income') AS income_on,
       min(received_on) FILTER (kind = 'cash_flow') AS cash_flow_on,
       CASE WHEN count(DISTINCT kind) = 3
            THEN greatest(balance_on, income_on, cash_flow_on) END AS complete_on
FROM arrivals
WHERE kind IS NOT NULL
GROUP BY corp_name, year, report_kind, scope
