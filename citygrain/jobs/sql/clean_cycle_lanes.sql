-- uses: features, feature_districts
SELECT feature_id, arrondissement, props ->> 'nom' AS nom, props ->> 'amenagement' AS amenagement,
       props ->> 'cote_amenagement' AS cote_amenagement, props ->> 'sens' AS sens,
       props ->> 'surface' AS surface, props ->> 'coronapiste' AS coronapiste,
       props ->> 'voie_a_sens_unique' AS voie_a_sens_unique
FROM features
LEFT JOIN feature_districts USING (feature_id)
WHERE layer = 'cycle_lanes'
