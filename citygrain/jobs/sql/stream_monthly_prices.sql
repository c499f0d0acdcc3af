-- uses: clean_sales
SELECT arrondissement, annee, mois, count(*) AS nb_transactions, avg(prix_m2) AS prix_m2_moyen,
       min(prix_m2) AS prix_m2_min, max(prix_m2) AS prix_m2_max
FROM clean_sales
GROUP BY ALL
