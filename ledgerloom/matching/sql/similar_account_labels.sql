-- uses: accepted
WITH labels AS (
    SELECT DISTINCT account_name AS label,
           regexp_replace(account_name, '[\pZ\t-\r\x1c-\x1f\x85]', '', 'g') AS text
    FROM accepted
), sets AS (
    SELECT label, row_number() OVER (ORDER BY label) AS label_no,
           list_distinct([substr(text, i, 2) FOR i IN range(1, length(text))]) AS pairs
    FROM labels
), tokens AS (
    SELECT label_no, len(pairs) AS size, unnest(pairs) AS token FROM sets
), scored AS (
    SELECT a.label_no AS a_no, b.label_no AS b_no,
           count(*) / (a.size + b.size - count(*)) AS similarity
    FROM tokens AS a
    JOIN tokens AS b ON a.token = b.token AND a.label_no < b.label_no
    GROUP BY a.label_no, b.label_no, a.size, b.size
)
SELECT a.label AS label_a, b.label AS label_b, similarity
FROM scored
JOIN sets AS a ON a.label_no = a_no
JOIN sets AS b ON b.label_no = b_no
WHERE similarity >= 0.8
