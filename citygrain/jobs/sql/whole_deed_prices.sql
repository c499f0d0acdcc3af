SELECT *, valeur_fonciere / surface_m2 AS prix_m2,
       coalesce(valeur_fonciere / surface_m2 BETWEEN 500 AND 50000, false) AS plausible
FROM (
    SELECT id_mutation, min(code_commune) FILTER (dwelling) AS code_commune, count(*) AS nb_rows,
           count(*) FILTER (dwelling) AS nb_dwellings,
           sum(surface_reelle_bati) FILTER (dwelling) AS surface_m2,
           max(valeur_fonciere) FILTER (isfinite(valeur_fonciere) AND valeur_fonciere > 0) AS valeur_fonciere
    FROM (
        SELECT *, starts_with(code_commune, '75') AND type_local IN ('Appartement', 'Maison')
                  AND surface_reelle_bati > 0 AND surface_reelle_bati <= 1000 AS dwelling
        FROM property_sales
    )
    GROUP BY id_mutation
)
WHERE nb_dwellings > 0
