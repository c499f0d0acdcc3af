-- uses: point_texts, lambert_points, features, block_vertices
-- Every known position with the block that contains it.
WITH edges AS (
    SELECT code_iris, longitude AS x1, latitude AS y1,
           lead(longitude) OVER ring AS x2, lead(latitude) OVER ring AS y2
    FROM block_vertices
    WINDOW ring AS (PARTITION BY code_iris, ring_no ORDER BY vertex_no)
    QUALIFY x2 IS NOT NULL
)
SELECT longitude, latitude, code_iris
FROM (
    SELECT longitude, latitude FROM point_texts
    UNION SELECT longitude, latitude FROM lambert_points
    UNION SELECT longitude, latitude FROM features
    UNION SELECT longitude, latitude FROM property_sales
)
JOIN edges ON latitude >= least(y1, y2) AND latitude < greatest(y1, y2)
WHERE longitude < x1 + (latitude - y1) / (y2 - y1) * (x2 - x1)
GROUP BY ALL
HAVING count(*) % 2 = 1
