-- uses: clean_sales, clean_blocks, point_blocks
SELECT code_iris, nom_iris, insee_com,
       (median(prix_m2) * 10)::BIGINT / 10 AS prix_m2_median,
       (avg(prix_m2) * 10)::BIGINT / 10 AS prix_m2_moyen,
       nullif(count(prix_m2), 0) AS nb_transactions,
       (median(surface_reelle_bati) * 10)::BIGINT / 10 AS surface_median,
       min(annee) AS annee_min, max(annee) AS annee_max
FROM clean_blocks
LEFT JOIN (clean_sales JOIN point_blocks USING (longitude, latitude)) USING (code_iris)
GROUP BY ALL
