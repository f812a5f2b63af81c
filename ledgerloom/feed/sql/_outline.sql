-- uses: accepted
-- The labelled lines, each with the nearest earlier line of its outline that is indented less.
SELECT line.file_seq, line.row_no, line.account_code, line.account_name, line.amount,
       max(above.row_no) AS parent_row_no
FROM accepted AS line
LEFT JOIN accepted AS above
  ON above.file_seq = line.file_seq
 AND above.stock_code = line.stock_code
 AND above.statement_type = line.statement_type
 AND above.account_name IS NOT NULL
 AND above.row_no < line.row_no
 AND above.indent < line.indent
WHERE line.account_name IS NOT NULL
GROUP BY ALL
