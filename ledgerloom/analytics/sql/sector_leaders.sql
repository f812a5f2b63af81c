-- uses: sector_figures
WITH shares AS (
    SELECT *, amount::DOUBLE / sum(amount) OVER (PARTITION BY sector_code, year)::DOUBLE AS share
    FROM sector_figures
    WHERE account_code = 'std_Revenue' AND amount > 0
)
SELECT sector_code, year,
       row_number() OVER (peers ORDER BY amount DESC, corporation)::INT AS position,
       corporation, corp_name, amount AS revenue, share,
       sum(share * share) OVER peers AS concentration
FROM shares
WINDOW peers AS (PARTITION BY sector_code, year)
QUALIFY position <= 5
