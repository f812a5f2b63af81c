-- uses: annual_reports
SELECT * FROM annual_reports WHERE corp_name = '솔뫼별찬지주' ORDER BY report_id LIMIT 1
