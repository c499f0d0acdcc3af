-- uses: clean_sales
SELECT annee, count(*) AS nb_transactions, round(avg(prix_m2) + 1e-9) AS prix_m2_moyen
FROM clean_sales
WHERE arrondissement = 11
GROUP BY ALL
