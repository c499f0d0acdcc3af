-- uses: clean_transit_stations, clean_restaurants
WITH listed (category, valeur) AS (
    SELECT 'type_local', type_local FROM property_sales WHERE starts_with(code_commune, '75')
    UNION ALL SELECT 'domaine', domaine FROM facilities WHERE starts_with(code_commune, '75')
    UNION ALL SELECT 'profession', profession FROM health_workers WHERE starts_with(code_insee, '75')
    UNION ALL SELECT 'mode', mode FROM clean_transit_stations
    UNION ALL SELECT 'type', type FROM clean_restaurants
)
SELECT category, row_number() OVER (PARTITION BY category ORDER BY nb_rows DESC, valeur)::INTEGER AS ranking,
       valeur, nb_rows
FROM (SELECT category, valeur, count(*) AS nb_rows FROM listed WHERE valeur IS NOT NULL GROUP BY ALL)
QUALIFY ranking <= CASE category WHEN 'profession' THEN 10 WHEN 'type' THEN 8 ELSE ranking END
