-- uses: report_types_after
SELECT * FROM report_types_after
