-- uses: stored_items
WITH companies AS (
    SELECT corporation, count(*) AS amounts,
           histogram(regexp_extract(number::VARCHAR, '[1-9]')) AS counts
    FROM stored_items AS i
    JOIN report AS r ON r.id = i.report
    WHERE number <> 0 AND corporation IS NOT NULL
    GROUP BY corporation
), digits AS (
    SELECT *, unnest(range(1, 10))::INT AS digit FROM companies
), shares AS (
    SELECT *, coalesce(counts[digit::VARCHAR], 0) / amounts AS share FROM digits
)
SELECT corporation, amounts, first(digit ORDER BY share DESC, digit) AS commonest_digit,
       avg(abs(share - log10(1 + 1 / digit))) AS deviation
FROM shares
GROUP BY corporation, amounts
