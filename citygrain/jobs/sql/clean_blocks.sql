-- uses: block_vertices
WITH ring_areas AS (
    SELECT a.code_iris, sum((b.x - a.x) * (b.y + a.y)) AS clockwise_area
    FROM block_vertices a
    JOIN block_vertices b
      ON b.code_iris = a.code_iris AND b.ring_no = a.ring_no AND b.vertex_no = a.vertex_no + 1
    GROUP BY a.code_iris, a.ring_no
), ring_counts AS (
    SELECT code_iris, count_if(clockwise_area > 0) AS shells, count_if(clockwise_area < 0) AS holes
    FROM ring_areas
    GROUP BY ALL
)
SELECT code_iris, nom_iris, insee_com, nom_com,
       coalesce(shells, 0)::INTEGER AS nb_polygons, coalesce(holes, 0)::INTEGER AS nb_holes,
       count(vertex_no)::INTEGER AS nb_vertices, min(longitude) AS min_lon, min(latitude) AS min_lat,
       max(longitude) AS max_lon, max(latitude) AS max_lat
FROM census_blocks
LEFT JOIN ring_counts USING (code_iris)
LEFT JOIN block_vertices USING (code_iris)
WHERE starts_with(insee_com, '75')
GROUP BY ALL
