-- uses: single_sales
SELECT *, (valeur_fonciere - previous_valeur) / previous_valeur * 100 AS gain_pct
FROM (
    SELECT id_mutation, arrondissement, date_mutation, valeur_fonciere,
           lag(id_mutation) OVER dwelling AS previous_id,
           lag(valeur_fonciere) OVER dwelling AS previous_valeur,
           (date_mutation - lag(date_mutation) OVER dwelling)::INT AS holding_days
    FROM single_sales
    WINDOW dwelling AS (
        PARTITION BY longitude, latitude, type_local, surface_reelle_bati, nombre_pieces_principales
        ORDER BY date_mutation, id_mutation)
)
WHERE previous_id IS NOT NULL
