-- uses: clean_sales
SELECT arrondissement, round(median(prix_m2) + 1e-9) AS prix_m2_median FROM clean_sales GROUP BY ALL
