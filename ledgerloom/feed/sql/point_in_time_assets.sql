-- uses: accepted
WITH quarter_ends AS (
    SELECT last_day(DATE '2020-03-01' + to_months(3 * range::INT)) AS as_of FROM range(24)
)
SELECT corp_name, as_of, try_cast(a.period_end AS DATE) AS period_end,
       received_at::DATE AS received_on, amount AS assets
FROM accepted AS a
JOIN quarter_ends ON received_at::DATE <= as_of
WHERE account_code = 'std_Assets' AND currency = 'KRW' AND amount IS NOT NULL
  AND NOT contains(statement_type, '연결')
  AND regexp_full_match(a.period_end, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
  AND try_cast(a.period_end AS DATE) IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY corp_name, as_of ORDER BY a.period_end DESC, received_at DESC, seq DESC) = 1
