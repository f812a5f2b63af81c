WITH items AS (
    SELECT account_code, nullif(account_name, 'nan') AS label, r.corporation, r.year
    FROM report_item AS i
    LEFT JOIN report AS r ON r.id = i.report
    WHERE account_code <> 'nan'
), usual AS (
    SELECT account_code, label AS usual_label
    FROM items
    WHERE label IS NOT NULL
    GROUP BY account_code, label
    QUALIFY row_number() OVER (PARTITION BY account_code ORDER BY count(*) DESC, label) = 1
)
SELECT account_code, count(*) AS items, count(DISTINCT label) AS labels, usual_label,
       count(DISTINCT corporation) AS corporations, min(year) AS first_year, max(year) AS last_year
FROM items
LEFT JOIN usual USING (account_code)
GROUP BY ALL
