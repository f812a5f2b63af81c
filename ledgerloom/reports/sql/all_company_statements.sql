-- uses: statement_lines
SELECT * FROM statement_lines ORDER BY date NULLS FIRST
