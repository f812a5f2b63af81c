-- uses: corporations_after
SELECT * FROM corporations_after
