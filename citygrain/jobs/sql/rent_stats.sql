-- uses: clean_rents
SELECT arrondissement, annee, type_location, nb_pieces, epoque,
       round(avg(loyer_ref)::DECIMAL(28, 9), 2)::DOUBLE AS loyer_ref_moyen,
       round(avg(loyer_max)::DECIMAL(28, 9), 2)::DOUBLE AS loyer_max_moyen,
       round(avg(loyer_min)::DECIMAL(28, 9), 2)::DOUBLE AS loyer_min_moyen
FROM clean_rents
GROUP BY ALL
