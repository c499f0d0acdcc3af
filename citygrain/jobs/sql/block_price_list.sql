-- uses: block_prices
SELECT code_iris, prix_m2_median FROM block_prices
