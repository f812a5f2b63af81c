-- uses: accepted
WITH listings AS (
    SELECT DISTINCT corp_name, market, stock_code, sector_code,
           (SELECT min(id) FROM market WHERE name = a.market) AS market_id,
           (SELECT min(id) FROM sector WHERE code = sector_code) AS sector_id
    FROM accepted AS a
)
SELECT *,
       (SELECT min(id)
        FROM corporation
        WHERE name = corp_name AND sector = sector_id) AS corporation_id
FROM listings
