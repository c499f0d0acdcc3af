-- uses: price_trend
SELECT annee, round(sum(prix_m2_median * nb_transactions) / sum(nb_transactions) + 1e-9) AS prix,
       sum(nb_transactions)::BIGINT AS nb_transactions
FROM price_trend
GROUP BY annee
