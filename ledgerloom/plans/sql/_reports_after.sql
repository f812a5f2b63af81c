-- uses: report_keys
SELECT id, quarter, year, corporation, report_type, date, false AS is_new FROM report
UNION ALL
SELECT (SELECT coalesce(max(id), 0) FROM report) + row_number() OVER (ORDER BY min(seq)),
       report_kind, k.year, k.corporation, k.report_type, period_end, true
FROM report_keys AS k
ANTI JOIN report AS r
  ON r.year = k.year AND r.corporation = k.corporation AND r.report_type = k.report_type
 AND r.quarter IS NOT DISTINCT FROM report_kind AND r.date IS NOT DISTINCT FROM period_end
GROUP BY report_kind, k.year, k.corporation, k.report_type, period_end
