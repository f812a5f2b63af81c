-- uses: outline
-- Walk down from each blank line through blank lines. A walk that runs out of children ends in a
-- row without a line, which makes the total incomplete.
WITH RECURSIVE walk AS (
    SELECT file_seq, row_no, account_code, row_no AS reached, amount, 0 AS levels
    FROM outline
    WHERE amount IS NULL AND parent_row_no IS NOT NULL
    UNION ALL
    SELECT walk.file_seq, walk.row_no, walk.account_code, child.row_no, child.amount, levels + 1
    FROM walk
    LEFT JOIN outline AS child
      ON child.file_seq = walk.file_seq AND child.parent_row_no = walk.reached
    WHERE walk.amount IS NULL AND walk.reached IS NOT NULL
)
SELECT file_seq, row_no, account_code, sum(amount) AS derived_amount, max(levels) AS levels
FROM walk
GROUP BY ALL
HAVING count(reached) = count(*)
