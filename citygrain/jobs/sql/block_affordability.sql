-- uses: block_prices, clean_income
SELECT code_iris, prix_m2_median, revenu_median,
       (prix_m2_median * 40 / nullif(revenu_median, 0) * 100)::BIGINT / 100 AS indice_pression_immo,
       ((later - earlier) / earlier * 100 * 10)::BIGINT / 10 AS evol_prix_2021_2024_pct
FROM block_prices
LEFT JOIN (
    SELECT code_iris, median(revenu_median) AS revenu_median FROM clean_income GROUP BY ALL
) USING (code_iris)
LEFT JOIN (
    SELECT code_iris, median(prix_m2) FILTER (annee = 2021) AS earlier,
           median(prix_m2) FILTER (annee = 2024) AS later
    FROM clean_sales
    JOIN point_blocks USING (longitude, latitude)
    GROUP BY ALL
) USING (code_iris)
