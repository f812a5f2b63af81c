-- uses: table_counts, new_ids
SELECT table_name, count(id) AS rows_inserted, min(id) AS first_id, max(id) AS last_id
FROM table_counts
LEFT JOIN new_ids USING (table_name)
GROUP BY table_name
