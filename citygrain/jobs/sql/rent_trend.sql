-- uses: rent_stats
SELECT arrondissement, annee, count(*) AS nb_classes,
       floor((sum(loyer_ref_moyen) + 1e-9) * 10 + 0.5) / 10 AS loyer_somme,
       floor((avg(loyer_ref_moyen) + 1e-9) * 10 + 0.5) / 10 AS loyer_moyen
FROM rent_stats
GROUP BY ALL
