-- uses: plausible_sales
SELECT * FROM plausible_sales WHERE starts_with(code_commune, '75')
