-- uses: cleaned
SELECT source_file, year, count(*) AS row_count FROM cleaned GROUP BY ALL
