-- uses: clean_sales, clean_rents
SELECT arrondissement, annee, rooms AS nb_pieces, nb_transactions, prix_m2_median, loyer_ref_median,
       loyer_ref_median * 12 / prix_m2_median * 100 AS yield_pct
FROM (
    SELECT arrondissement, annee, least(nombre_pieces_principales, 4) AS rooms,
           count(*) AS nb_transactions, median(prix_m2) AS prix_m2_median
    FROM clean_sales
    WHERE type_local = 'Appartement' AND nombre_pieces_principales >= 1
    GROUP BY ALL
)
JOIN (
    SELECT arrondissement, annee, least(nb_pieces, 4) AS rooms, median(loyer_ref) AS loyer_ref_median
    FROM clean_rents
    WHERE type_location = 'non meublé' AND nb_pieces >= 1
    GROUP BY ALL
) USING (arrondissement, annee, rooms)
