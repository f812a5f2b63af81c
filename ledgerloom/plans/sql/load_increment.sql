-- uses: table_counts, new_ids
WITH gains AS (
    SELECT table_name, row_count, count(id) AS gained, coalesce(max(id), max_id) AS highest_id
    FROM table_counts
    LEFT JOIN new_ids USING (table_name)
    GROUP BY table_name, row_count, max_id
)
SELECT unnest([1, 2]) AS run, table_name,
       unnest([row_count, row_count + gained]) AS rows_before,
       unnest([gained, 0]) AS rows_inserted,
       row_count + gained AS rows_after,
       highest_id AS max_id
FROM gains
