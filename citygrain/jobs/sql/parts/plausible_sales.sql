-- Dwelling sales within the cleaning bounds, in any commune.
SELECT id_mutation, sold AS date_mutation, year(sold)::INTEGER AS annee, month(sold)::INTEGER AS mois,
       TRY_CAST(regexp_extract(code_commune, '\d\d$') AS INTEGER) AS arrondissement,
       code_commune, adresse_nom_voie, code_postal, type_local, surface_reelle_bati,
       nombre_pieces_principales, valeur_fonciere, valeur_fonciere / surface_reelle_bati AS prix_m2,
       latitude, longitude
FROM (
    SELECT *, TRY_CAST(regexp_extract(date_mutation, '^\d{4}-\d\d-\d\d$') AS DATE) AS sold
    FROM property_sales
)
WHERE code_commune IS NOT NULL AND type_local IN ('Appartement', 'Maison')
  AND surface_reelle_bati > 0 AND surface_reelle_bati <= 1000 AND valeur_fonciere > 0
  AND valeur_fonciere / surface_reelle_bati BETWEEN 500 AND 50000
