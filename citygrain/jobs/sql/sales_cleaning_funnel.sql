WITH reached AS (
    SELECT CASE
        WHEN starts_with(code_commune, '75') IS NOT TRUE THEN 1
        WHEN (type_local IN ('Appartement', 'Maison')) IS NOT TRUE THEN 2
        WHEN (valeur_fonciere > 0 AND NOT isnan(valeur_fonciere)
              AND surface_reelle_bati > 0 AND surface_reelle_bati <= 1000) IS NOT TRUE THEN 3
        WHEN valeur_fonciere / surface_reelle_bati NOT BETWEEN 500 AND 50000 THEN 4
        ELSE 5
    END AS last_stage
    FROM property_sales
)
SELECT stage_no, stage, (SELECT count(*) FROM reached WHERE last_stage >= stage_no) AS nb_rows,
       (SELECT count(*) FROM reached WHERE last_stage = stage_no - 1) AS nb_dropped
FROM (VALUES (1, 'raw'), (2, 'region'), (3, 'dwelling'), (4, 'values'), (5, 'price_m2')) stages (stage_no, stage)
