-- uses: district_scores, sales_indicators, rent_indicators, social_housing_indicators
SELECT arrondissement, d.nom_arrondissement, surface_m2,
       coalesce(s.prix_m2_median, 0) AS prix_m2_median,
       coalesce(nb_transactions, 0) AS nb_transactions,
       coalesce(surface_median, 0) AS surface_median,
       coalesce(evol_prix_2021_2024_pct, 0) AS evol_prix_2021_2024_pct,
       coalesce(loyer_ref_median, 0) AS loyer_ref_median,
       coalesce(loyer_max_median, 0) AS loyer_max_median,
       coalesce(nb_logements_sociaux, 0) AS nb_logements_sociaux,
       coalesce(nb_programmes, 0) AS nb_programmes,
       scores.revenu_median, scores.taux_pauvrete, coalesce(indice_gini, 0) AS indice_gini,
       coalesce((s.prix_m2_median * 40 / nullif(i.revenu_median, 0) * 100)::BIGINT / 100, 0)
           AS indice_pression_immo,
       a.* EXCLUDE arrondissement, g.* EXCLUDE arrondissement, m.* EXCLUDE arrondissement,
       surface_m2 / 1000000 AS surface_km2, score_iau, score_iqv, score_imm, score_ist
FROM clean_districts d
JOIN district_scores scores USING (arrondissement)
JOIN amenity_indicators a USING (arrondissement)
JOIN green_indicators g USING (arrondissement)
JOIN mobility_indicators m USING (arrondissement)
LEFT JOIN sales_indicators s USING (arrondissement)
LEFT JOIN rent_indicators USING (arrondissement)
LEFT JOIN social_housing_indicators USING (arrondissement)
LEFT JOIN income_indicators i USING (arrondissement)
