-- uses: clean_social_housing, clean_green_spaces, clean_monuments, clean_trees
-- uses: clean_cycle_lanes, clean_restaurants, clean_health_workers
WITH amounts (source, arrondissement, amount) AS (
    SELECT 'social_housing', arrondissement, nb_logements FROM clean_social_housing
    UNION ALL SELECT 'green_spaces', arrondissement, surface_m2 FROM clean_green_spaces
    UNION ALL SELECT 'monuments', arrondissement, 1 FROM clean_monuments
    UNION ALL SELECT 'trees', arrondissement, 1 FROM clean_trees
    UNION ALL SELECT 'cycle_lanes', arrondissement, 1 FROM clean_cycle_lanes
    UNION ALL SELECT 'restaurants', arrondissement, if(type IS NULL, 0, 1) FROM clean_restaurants
    UNION ALL SELECT 'health_workers', arrondissement, if(nom IS NULL, 0, 1) FROM clean_health_workers
)
SELECT source,
       row_number() OVER (PARTITION BY source ORDER BY total DESC, arrondissement)::INTEGER AS ranking,
       arrondissement, total
FROM (SELECT source, arrondissement, coalesce(sum(amount), 0) AS total FROM amounts GROUP BY ALL)
WHERE arrondissement IS NOT NULL
QUALIFY ranking <= if(source = 'social_housing', 10, 5)
