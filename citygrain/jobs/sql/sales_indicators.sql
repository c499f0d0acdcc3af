-- uses: clean_sales
SELECT arrondissement, (price * 10)::BIGINT / 10 AS prix_m2_median, nb_transactions,
       (area * 10)::BIGINT / 10 AS surface_median,
       ((later - earlier) / earlier * 100 * 10)::BIGINT / 10 AS evol_prix_2021_2024_pct
FROM (
    SELECT arrondissement, median(prix_m2) AS price, count(*) AS nb_transactions,
           median(surface_reelle_bati) AS area,
           median(prix_m2) FILTER (annee = 2021) AS earlier,
           median(prix_m2) FILTER (annee = 2024) AS later
    FROM clean_sales
    WHERE arrondissement IS NOT NULL
    GROUP BY ALL
)
