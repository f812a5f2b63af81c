-- uses: stock_codes_after
SELECT * FROM stock_codes_after
