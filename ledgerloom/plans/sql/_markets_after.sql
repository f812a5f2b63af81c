-- uses: accepted
SELECT *, false AS is_new FROM market
UNION ALL
SELECT (SELECT coalesce(max(id), 0) FROM market) + row_number() OVER (ORDER BY min(seq)),
       a.market, '', true
FROM accepted AS a
ANTI JOIN market AS m ON m.name = a.market
GROUP BY a.market
