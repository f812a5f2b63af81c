-- uses: figures
SELECT corporation, scope, year, quarter_no, amount AS assets,
       lag(amount) OVER (
           PARTITION BY corporation, scope ORDER BY year, quarter_no) AS previous_assets,
       CASE WHEN assets >= 100 * previous_assets THEN 'up'
            WHEN 100 * assets <= previous_assets THEN 'down' END AS direction
FROM figures
WHERE account_code = 'std_Assets' AND amount > 0
QUALIFY direction IS NOT NULL
