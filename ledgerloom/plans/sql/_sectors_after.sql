-- uses: accepted
SELECT *, false AS is_new FROM sector
UNION ALL
SELECT (SELECT coalesce(max(id), 0) FROM sector) + row_number() OVER (ORDER BY min(seq)),
       sector_code, arg_min(sector_name, seq), true
FROM accepted
ANTI JOIN sector ON code = sector_code
GROUP BY sector_code
