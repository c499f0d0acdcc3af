-- uses: lambert_points, point_districts
SELECT type_equipement, type_label, domaine, sous_domaine, code_commune, arrondissement,
       longitude, latitude
FROM facilities
JOIN lambert_points ON x = lambert_x AND y = lambert_y
LEFT JOIN point_districts USING (longitude, latitude)
WHERE starts_with(code_commune, '75')
