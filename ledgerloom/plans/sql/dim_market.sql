-- uses: markets_after
SELECT * FROM markets_after
