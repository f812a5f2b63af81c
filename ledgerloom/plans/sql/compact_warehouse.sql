WITH types AS (
    SELECT id, min(id) OVER (PARTITION BY name) AS survivor FROM report_type WHERE name IS NOT NULL
), companies AS (
    SELECT id, min(id) OVER (PARTITION BY name, sector) AS survivor
    FROM corporation
    WHERE name IS NOT NULL
), repointed AS (
    SELECT r.id, quarter, year, coalesce(c.survivor, r.corporation) AS corporation,
           coalesce(t.survivor, r.report_type) AS report_type, date,
           (SELECT count(*) FROM report_item AS i WHERE i.report = r.id) AS items
    FROM report AS r
    LEFT JOIN companies AS c ON c.id = r.corporation
    LEFT JOIN types AS t ON t.id = r.report_type
)
SELECT min(id) AS id, quarter, year, corporation, report_type, date,
       count(*) AS merged_reports, sum(items)::BIGINT AS items
FROM repointed
GROUP BY ALL
