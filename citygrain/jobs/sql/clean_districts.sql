-- uses: district_polygons
SELECT arrondissement, c_arinsee AS code_insee, l_ar AS nom_arrondissement, surface AS surface_m2,
       4326 AS srid, if(polygons IS NULL, NULL, geom_json ->> 'type') AS geom_type,
       len(polygons)::INTEGER AS nb_polygons,
       (len(flatten(polygons)) - len(polygons))::INTEGER AS nb_holes,
       len(flatten(flatten(polygons)))::INTEGER AS nb_vertices
FROM district_polygons
