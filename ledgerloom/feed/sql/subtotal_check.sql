-- uses: outline
SELECT total.file_seq, total.row_no, total.account_code, total.amount,
       count(*) AS children,
       count(*) - count(child.amount) AS children_missing,
       sum(child.amount) AS children_sum,
       total.amount - sum(child.amount) AS difference
FROM outline AS total
JOIN outline AS child ON child.file_seq = total.file_seq AND child.parent_row_no = total.row_no
WHERE total.amount IS NOT NULL
GROUP BY total.file_seq, total.row_no, total.account_code, total.amount
