-- uses: figures
SELECT f.*, earlier.amount AS previous_amount,
       (f.amount - earlier.amount)::DOUBLE / nullif(abs(earlier.amount), 0)::DOUBLE AS growth
FROM figures AS f
LEFT JOIN figures AS earlier
  ON earlier.corporation = f.corporation AND earlier.quarter_no = f.quarter_no
 AND earlier.scope = f.scope AND earlier.account_code = f.account_code
 AND try_cast(earlier.year AS INT) = try_cast(f.year AS INT) - 1
