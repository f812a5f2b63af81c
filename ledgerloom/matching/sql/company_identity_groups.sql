-- uses: accepted
WITH RECURSIVE listings AS (
    SELECT DISTINCT corp_name, nullif(stock_code, '') AS ticker FROM accepted
), reach AS (
    SELECT corp_name, corp_name AS reached FROM listings
    UNION
    SELECT reach.corp_name, there.corp_name
    FROM reach
    JOIN listings AS here ON here.corp_name = reached
    JOIN listings AS there ON there.ticker = here.ticker
)
SELECT reach.corp_name, min(reached) AS group_name, count(DISTINCT reached) AS names,
       count(DISTINCT ticker) AS tickers
FROM reach
JOIN listings ON listings.corp_name = reached
GROUP BY reach.corp_name
