-- uses: sector_figures
WITH revenues AS (
    SELECT year, m.name AS market, sector_code, amount
    FROM sector_figures
    JOIN (SELECT corporation, arg_min(market, id) AS market_id FROM stock_code GROUP BY ALL)
         USING (corporation)
    JOIN market AS m ON m.id = market_id
    WHERE account_code = 'std_Revenue'
)
SELECT year,
       CASE WHEN market IS NULL AND sector_code IS NULL THEN 'total'
            WHEN market IS NULL THEN 'sector'
            WHEN sector_code IS NULL THEN 'market'
            ELSE 'market_sector' END AS level,
       market, sector_code, count(*) AS companies, sum(amount) AS revenue
FROM revenues
GROUP BY year, CUBE (market, sector_code)
