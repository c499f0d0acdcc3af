-- uses: district_scorecard
SELECT arrondissement, nom_arrondissement, prix_m2_median, evol_prix_2021_2024_pct, loyer_ref_median,
       nb_logements_sociaux, revenu_median, taux_pauvrete, COLUMNS('^score_'), surface_km2
FROM district_scorecard
