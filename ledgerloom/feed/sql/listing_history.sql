-- uses: accepted
WITH states AS (
    SELECT stock_code, try_cast(period_end AS DATE) AS valid_from, corp_name, market, sector_code
    FROM accepted
    WHERE regexp_full_match(period_end, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND valid_from IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY stock_code, period_end ORDER BY seq) = 1
), starts AS (
    SELECT *
    FROM states
    WINDOW dates AS (PARTITION BY stock_code ORDER BY valid_from)
    QUALIFY lag((corp_name, market, sector_code)) OVER dates
            IS DISTINCT FROM (corp_name, market, sector_code)
)
SELECT stock_code, valid_from,
       lead(valid_from) OVER (PARTITION BY stock_code ORDER BY valid_from) AS valid_to,
       corp_name, market, sector_code
FROM starts
