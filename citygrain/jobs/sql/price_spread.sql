-- uses: clean_sales
SELECT arrondissement, annee,
       quantile_cont(prix_m2, 0.10) AS p10, quantile_cont(prix_m2, 0.25) AS p25,
       quantile_cont(prix_m2, 0.50) AS p50, quantile_cont(prix_m2, 0.75) AS p75,
       quantile_cont(prix_m2, 0.90) AS p90, count(*) AS nb_transactions
FROM clean_sales
GROUP BY ALL
