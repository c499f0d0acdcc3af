-- uses: district_scorecard
WITH metrics AS (
    SELECT unnest(['prix_m2_median', 'loyer_ref_median', 'taux_pauvrete']) AS metric, 'lower' AS better
    UNION ALL SELECT unnest([
        'revenu_median', 'nb_logements_sociaux', 'score_iau', 'score_iqv', 'score_imm', 'nb_commerces',
        'nb_stations_transport', 'surface_verte_m2'
    ]), 'higher'
    UNION ALL SELECT unnest([
        'score_ist', 'nb_restos_bars', 'nb_monuments', 'nb_arbres', 'nb_pros_sante', 'capacite_velib'
    ]), NULL
), figures AS (
    UNPIVOT (
        SELECT arrondissement, COLUMNS(* EXCLUDE (arrondissement, nom_arrondissement))::DOUBLE
        FROM district_scorecard
    ) ON COLUMNS(* EXCLUDE arrondissement) INTO NAME metric VALUE value
)
SELECT a.arrondissement AS arrondissement_1, b.arrondissement AS arrondissement_2, metric,
       a.value AS value_1, b.value AS value_2, printf('%.1f', b.value - a.value)::DOUBLE + 0 AS difference,
       CASE
           WHEN better IS NULL THEN NULL
           WHEN a.value = b.value THEN 0
           WHEN (a.value > b.value) = (better = 'higher') THEN 1
           ELSE 2
       END AS winner
FROM metrics
JOIN figures a USING (metric)
JOIN figures b USING (metric)
WHERE a.arrondissement < b.arrondissement
