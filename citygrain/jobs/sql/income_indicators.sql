-- uses: clean_income
SELECT arrondissement, (median(revenu_median) * 10)::BIGINT / 10 AS revenu_median,
       (median(taux_pauvrete) * 10)::BIGINT / 10 AS taux_pauvrete,
       (median(indice_gini) * 10)::BIGINT / 10 AS indice_gini
FROM clean_income
WHERE arrondissement IS NOT NULL
GROUP BY ALL
