-- uses: statement_lines
SELECT *
FROM statement_lines
WHERE corp_name = '솔뫼별찬지주' AND name LIKE '%포괄손익%연결%'
ORDER BY date NULLS FIRST
