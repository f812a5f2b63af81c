-- uses: cleaned
SELECT raw.sector_code, count(*) AS row_count, cleaned.sector_code AS code
FROM filing_rows AS raw
JOIN cleaned USING (file_seq, row_no)
GROUP BY ALL
