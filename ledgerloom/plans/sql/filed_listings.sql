-- uses: accepted
SELECT DISTINCT corp_name, market, stock_code, sector_code FROM accepted
