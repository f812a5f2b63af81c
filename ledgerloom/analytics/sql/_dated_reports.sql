-- The reports that have a company, a four-digit year and a known report kind.
SELECT *, list_position(['1분기보고서', '반기보고서', '3분기보고서', '사업보고서'], quarter) AS quarter_no
FROM report
WHERE corporation IS NOT NULL AND regexp_full_match(year, '[0-9]{4}') AND quarter_no IS NOT NULL
