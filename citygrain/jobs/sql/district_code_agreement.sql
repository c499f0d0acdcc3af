-- uses: clean_sales, clean_social_housing, clean_trees, point_districts
SELECT source, declared, located,
       CASE
           WHEN longitude IS NULL OR latitude IS NULL THEN 'no_point'
           WHEN located IS NULL THEN 'outside'
           WHEN declared = located THEN 'agree'
           ELSE 'differ'
       END AS status,
       count(*) AS nb_rows
FROM (
    SELECT 'sales' AS source, arrondissement AS declared, longitude, latitude FROM clean_sales
    UNION ALL SELECT 'social_housing', arrondissement, longitude, latitude FROM clean_social_housing
    UNION ALL SELECT 'trees', arrondissement, longitude, latitude FROM clean_trees
)
LEFT JOIN (
    SELECT longitude, latitude, min(arrondissement) AS located FROM point_districts GROUP BY ALL
) USING (longitude, latitude)
GROUP BY ALL
