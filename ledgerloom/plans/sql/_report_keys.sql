-- uses: accepted, corporations_after, report_types_after
-- The accepted rows with the company and type ids of their reports.
SELECT accepted.*, corporation, report_type
FROM accepted
JOIN (SELECT name, min(id) AS corporation FROM corporations_after GROUP BY name) AS c
  ON c.name = corp_name
JOIN (SELECT name, min(id) AS report_type FROM report_types_after GROUP BY name) AS t
  ON t.name = statement_type
