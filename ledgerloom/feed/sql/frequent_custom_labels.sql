-- uses: accepted
SELECT account_name, count(*) AS estimated_rows, (sum(count(*)) OVER ())::BIGINT AS total_rows
FROM accepted
WHERE account_name IS NOT NULL AND NOT starts_with(coalesce(account_code, ''), 'std_')
GROUP BY account_name
QUALIFY estimated_rows * 200 >= total_rows
