-- uses: features, feature_districts
SELECT feature_id, arrondissement, TRY_CAST(props ->> 'nsq_espace_vert' AS BIGINT) AS id_ev,
       props ->> 'nom_ev' AS nom, props ->> 'type_ev' AS type, props ->> 'categorie' AS categorie,
       TRY_CAST(props ->> 'surface_totale_reelle' AS DOUBLE) AS surface_m2,
       props ->> 'ouvert_ferme' AS ouvert
FROM features
LEFT JOIN feature_districts USING (feature_id)
WHERE layer = 'green_spaces'
