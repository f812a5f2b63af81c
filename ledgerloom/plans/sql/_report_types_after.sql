-- uses: accepted
SELECT *, false AS is_new FROM report_type
UNION ALL
SELECT (SELECT coalesce(max(id), 0) FROM report_type) + row_number() OVER (ORDER BY min(seq)),
       statement_type, '', true
FROM accepted
ANTI JOIN report_type ON name = statement_type
GROUP BY statement_type
