-- uses: plausible_sales
WITH yearly AS (
    SELECT code_commune, annee, count(*) AS nb_transactions, median(prix_m2) AS prix_m2_median
    FROM plausible_sales
    WHERE annee IS NOT NULL
    GROUP BY ALL
)
SELECT b.*, ((b.prix_m2_median - a.prix_m2_median) / a.prix_m2_median * 100 * 10)::BIGINT / 10 AS evol_pct
FROM yearly b
LEFT JOIN yearly a ON a.code_commune = b.code_commune AND a.annee = b.annee - 1
