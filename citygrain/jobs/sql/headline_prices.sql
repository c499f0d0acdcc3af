-- uses: price_stats
SELECT arrondissement, annee,
       coalesce(max(prix_m2_median) FILTER (type_local = 'Appartement'), max(prix_m2_median))
           AS prix_m2_median,
       sum(nb_transactions)::BIGINT AS nb_transactions
FROM price_stats
GROUP BY arrondissement, annee
