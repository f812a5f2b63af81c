-- uses: annual_reports
SELECT * FROM annual_reports
