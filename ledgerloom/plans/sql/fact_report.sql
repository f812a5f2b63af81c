-- uses: reports_after
SELECT * FROM reports_after
