-- uses: accepted, sectors_after
SELECT *, false AS is_new FROM corporation
UNION ALL
SELECT (SELECT coalesce(max(id), 0) FROM corporation) + row_number() OVER (ORDER BY min(seq)),
       corp_name, sector_id, '', true
FROM accepted
JOIN (SELECT code, min(id) AS sector_id FROM sectors_after GROUP BY code) ON code = sector_code
ANTI JOIN corporation ON name = corp_name AND sector = sector_id
GROUP BY corp_name, sector_id
