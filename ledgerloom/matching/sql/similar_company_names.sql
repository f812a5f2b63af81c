-- uses: accepted
-- DuckDB's edit distance counts bytes, so the edits are tried one by one.
WITH names AS (
    SELECT corp_name, list(DISTINCT stock_code) AS tickers,
           translate(regexp_replace(nfc_normalize(corp_name), '[\pZ\t-\r\x1c-\x1f\x85]', '', 'g'),
                     'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS form
    FROM accepted
    GROUP BY corp_name
), edited AS (
    SELECT *, [left(form, i) || substr(form, i + 2) FOR i IN range(length(form))] AS shortened
    FROM names
)
SELECT a.corp_name AS name_a, b.corp_name AS name_b, (a.form <> b.form)::INT AS distance,
       list_has_any(a.tickers, b.tickers) AS share_ticker
FROM edited AS a
JOIN edited AS b ON a.corp_name < b.corp_name
WHERE a.form = b.form OR a.form IN b.shortened OR b.form IN a.shortened
   OR len([1 FOR x, i IN a.shortened IF x = b.shortened[i]]) > 0
