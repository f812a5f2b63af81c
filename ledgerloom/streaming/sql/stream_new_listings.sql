-- uses: accepted
SELECT stock_code, corp_name, market, sector_code,
       received_at::DATE AS first_seen_on,
       max(received_at::DATE) OVER ticker AS last_seen_on,
       count(*) OVER ticker AS row_count
FROM accepted
WINDOW ticker AS (PARTITION BY stock_code)
QUALIFY row_number() OVER (ticker ORDER BY received_at, seq) = 1
