-- uses: table_counts
SELECT table_name, row_count AS rows_before, 0::BIGINT AS rows_after FROM table_counts
