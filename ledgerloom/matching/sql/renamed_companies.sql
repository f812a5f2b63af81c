-- uses: accepted
SELECT c.id AS corporation, c.name AS corp_name, listing.code AS stock_code,
       holder.id AS owner, holder.name AS owner_name, count(*) AS row_count
FROM corporation AS c
JOIN accepted AS a ON a.corp_name = c.name
JOIN stock_code AS listing ON listing.code = a.stock_code
JOIN corporation AS holder ON holder.id = listing.corporation
WHERE c.id IN (SELECT corporation FROM report) AND c.id NOT IN (SELECT corporation FROM stock_code)
GROUP BY c.id, c.name, listing.id, listing.code, holder.id, holder.name
