-- uses: cleaned
SELECT raw.stock_code, count(*) AS row_count, cleaned.stock_code AS ticker,
       CASE WHEN cleaned.stock_code IS NOT NULL
            THEN contains(raw.stock_code, '[' || cleaned.stock_code || ']') END AS in_brackets
FROM filing_rows AS raw
JOIN cleaned USING (file_seq, row_no)
GROUP BY raw.stock_code, cleaned.stock_code
