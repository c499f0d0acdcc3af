-- uses: clean_districts, sales_indicators, rent_indicators, headline_prices, rent_trend
SELECT arrondissement, annee,
       coalesce(p.prix_m2_median, s.prix_m2_median, 0) AS prix_m2_median,
       coalesce(p.nb_transactions, s.nb_transactions, 0) AS nb_transactions,
       p.nb_transactions IS NOT NULL AS price_from_year,
       coalesce(loyer_moyen, r.loyer_ref_median, 0) AS loyer_ref_median,
       nb_classes IS NOT NULL AS rent_from_year
FROM (SELECT arrondissement, unnest([2021, 2022, 2023, 2024, 2025]) AS annee FROM clean_districts)
LEFT JOIN headline_prices p USING (arrondissement, annee)
LEFT JOIN rent_trend USING (arrondissement, annee)
LEFT JOIN sales_indicators s USING (arrondissement)
LEFT JOIN (SELECT arrondissement, loyer_ref_median FROM rent_indicators) r USING (arrondissement)
