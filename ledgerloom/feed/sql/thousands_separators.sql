-- uses: cleaned
SELECT currency,
       CASE WHEN NOT contains(amount_text, ',') THEN 'none'
            WHEN regexp_full_match(amount_text, '[+-]?[0-9]{1,3}(,[0-9]{3})+([.eE].*)?')
            THEN 'thousands'
            ELSE 'irregular' END AS commas,
       count(*) AS row_count, sum(amount) AS amount_sum
FROM cleaned
WHERE amount IS NOT NULL
GROUP BY currency, commas
