-- uses: figures
SELECT corporation, year, quarter_no, account_code,
       whole.amount AS consolidated_amount, parent.amount AS separate_amount,
       whole.amount - parent.amount AS difference,
       parent.amount::DOUBLE / nullif(whole.amount, 0)::DOUBLE AS parent_share
FROM figures AS whole
JOIN figures AS parent USING (corporation, year, quarter_no, account_code)
WHERE whole.scope = 'consolidated' AND parent.scope = 'separate'
