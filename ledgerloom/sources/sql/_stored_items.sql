-- The stored line items, with the value of each amount that is a number.
SELECT *,
       CASE WHEN regexp_full_match(amount, '[+-]?[0-9]+(,[0-9]+)*(\.[0-9]+)?([eE][+-]?[0-9]+)?')
            THEN try_cast(replace(amount, ',', '') AS DECIMAL(38, 6)) END AS number
FROM report_item
