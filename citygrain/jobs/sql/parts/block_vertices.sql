-- uses: lambert_points
SELECT code_iris, ring_no, vertex_no, x, y, longitude, latitude
FROM (
    SELECT code_iris, ring_no, unnest(ring, recursive := true), generate_subscripts(ring, 1) AS vertex_no
    FROM (
        SELECT code_iris, unnest(rings) AS ring, generate_subscripts(rings, 1) AS ring_no
        FROM census_blocks
        WHERE starts_with(insee_com, '75')
    )
)
JOIN lambert_points USING (x, y)
