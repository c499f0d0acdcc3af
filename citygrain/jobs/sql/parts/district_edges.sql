-- uses: district_polygons
SELECT arrondissement, unnest([
    {'x1': ring[i][1], 'y1': ring[i][2], 'x2': ring[i + 1][1], 'y2': ring[i + 1][2]}
    FOR i IN range(1, len(ring))
], recursive := true)
FROM (SELECT arrondissement, unnest(flatten(polygons)) AS ring FROM district_polygons)
