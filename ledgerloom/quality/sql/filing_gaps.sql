-- uses: dated_reports
WITH filed AS (
    SELECT DISTINCT corporation, year::INT AS year_no, quarter_no FROM dated_reports
), years AS (
    SELECT corporation, unnest(generate_series(min(year_no), max(year_no))) AS year_no,
           max(year_no * 10 + quarter_no) AS last_period
    FROM filed
    GROUP BY corporation
), expected AS (
    SELECT *, year_no * 10 + quarter_no AS period
    FROM years
    JOIN (SELECT DISTINCT corporation, quarter_no FROM filed) USING (corporation)
)
SELECT e.corporation, printf('%04d', e.year_no) AS year, e.quarter_no,
       printf('%04d', f.year_no) AS last_filed_year, f.quarter_no AS last_filed_quarter_no
FROM expected AS e
ASOF JOIN filed AS f ON f.corporation = e.corporation AND period >= f.year_no * 10 + f.quarter_no
WHERE period < last_period AND period > f.year_no * 10 + f.quarter_no
