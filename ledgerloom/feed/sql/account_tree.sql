-- uses: outline
WITH RECURSIVE tree AS (
    SELECT file_seq, row_no, parent_row_no, row_no AS root_row_no, 0 AS depth,
           account_name AS account_path
    FROM outline
    WHERE parent_row_no IS NULL
    UNION ALL
    SELECT child.file_seq, child.row_no, child.parent_row_no, root_row_no, depth + 1,
           account_path || ' > ' || child.account_name
    FROM tree
    JOIN outline AS child ON child.file_seq = tree.file_seq AND child.parent_row_no = tree.row_no
)
SELECT * FROM tree
