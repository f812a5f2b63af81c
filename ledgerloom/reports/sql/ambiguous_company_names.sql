SELECT id, name, sector, min(id) OVER (PARTITION BY name) AS reports_go_to
FROM corporation
WHERE name IS NOT NULL
QUALIFY id <> reports_go_to
