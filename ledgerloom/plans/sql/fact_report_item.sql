-- uses: report_keys, reports_after
SELECT (SELECT coalesce(max(id), 0) FROM report_item) + seq AS id, file_seq, row_no,
       (SELECT min(id)
        FROM reports_after AS r
        WHERE r.year = k.year AND r.corporation = k.corporation AND r.report_type = k.report_type
          AND r.quarter IS NOT DISTINCT FROM report_kind
          AND r.date IS NOT DISTINCT FROM period_end) AS report,
       currency, account_code, account_name, amount, amount_raw
FROM report_keys AS k
