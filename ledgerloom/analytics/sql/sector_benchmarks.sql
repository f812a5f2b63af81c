-- uses: sector_figures
WITH margins AS (
    SELECT corporation, year, sector_code, income.amount::DOUBLE / revenue.amount::DOUBLE AS margin
    FROM sector_figures AS income
    JOIN sector_figures AS revenue USING (corporation, year, sector_code)
    WHERE income.account_code = 'std_OperatingIncome'
      AND revenue.account_code = 'std_Revenue' AND revenue.amount > 0
)
SELECT *,
       count(*) OVER sector_year AS peers,
       median(margin) OVER sector_year AS median_margin,
       if(peers > 1, percent_rank() OVER (sector_year ORDER BY margin), NULL) AS percentile
FROM margins
WINDOW sector_year AS (PARTITION BY sector_code, year)
