-- uses: accepted
SELECT stock_code, corp_name, market, sector_code, file_seq, row_no
FROM accepted
QUALIFY row_number() OVER (PARTITION BY stock_code ORDER BY seq) = 1
