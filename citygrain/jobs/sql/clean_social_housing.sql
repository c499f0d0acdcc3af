-- uses: point_texts
SELECT id_livraison, annee,
       TRY_CAST(regexp_extract(arrondissement_texte, '\d+') AS INTEGER) AS arrondissement,
       adresse, code_postal, bailleur, nb_logements, nb_plai, nb_plus, nb_plus_cd, nb_pls,
       mode_realisation, nature_programme, latitude, longitude
FROM social_housing
LEFT JOIN point_texts ON text = geo_point_2d
WHERE annee IS NOT NULL AND arrondissement IS NOT NULL
