-- uses: sectors_after
SELECT * FROM sectors_after
