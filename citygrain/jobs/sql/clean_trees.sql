-- uses: point_texts
SELECT id_arbre, TRY_CAST(regexp_extract(arrondissement_texte, '\d+') AS INTEGER) AS arrondissement,
       type_emplacement, domanialite, nom_commun, genre, espece,
       nullif(hauteur_m, 'nan') AS hauteur_m, nullif(circonf_cm, 'nan') AS circonf_cm,
       stade, remarquable, latitude, longitude
FROM trees
LEFT JOIN point_texts ON text = geo_point_2d
WHERE arrondissement IS NOT NULL
