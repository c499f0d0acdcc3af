-- uses: clean_sales
SELECT arrondissement, annee, round(median(prix_m2) + 1e-9) AS prix_m2_median,
       count(*) AS nb_transactions
FROM clean_sales
GROUP BY ALL
