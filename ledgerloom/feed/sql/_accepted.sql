-- uses: cleaned
-- The accepted rows, counted in load order.
SELECT *, row_number() OVER (ORDER BY file_seq, row_no) AS seq
FROM cleaned
WHERE is_accepted
