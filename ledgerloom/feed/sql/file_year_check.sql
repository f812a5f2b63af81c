-- uses: cleaned
WITH dated AS (
    SELECT *,
           CASE WHEN regexp_full_match(period_end, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                THEN try_cast(period_end AS DATE) END AS closing_day
    FROM cleaned
)
SELECT source_file, year,
       min(closing_day) AS first_closing_date,
       max(closing_day) AS last_closing_date,
       count(closing_day) FILTER (left(period_end, 4) <> year) AS rows_in_other_years
FROM dated
GROUP BY source_file, year
