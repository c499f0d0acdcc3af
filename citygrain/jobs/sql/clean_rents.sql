-- uses: point_texts
SELECT annee, TRY_CAST(regexp_extract(code_quartier_insee[4:5], '\d\d') AS INTEGER) AS arrondissement,
       id_quartier, nom_quartier, secteur, nb_pieces, epoque, type_location, loyer_ref,
       nullif(loyer_max, 'nan') AS loyer_max, nullif(loyer_min, 'nan') AS loyer_min,
       code_quartier_insee, latitude, longitude
FROM rents
LEFT JOIN point_texts ON text = geo_point_2d
WHERE NOT isnan(loyer_ref)
