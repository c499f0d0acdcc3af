-- uses: point_texts, lambert_points, features, district_edges
-- Every known position with each district that strictly contains it.
SELECT longitude, latitude, arrondissement
FROM (
    SELECT *, (x2 - x1) * (latitude - y1) - (y2 - y1) * (longitude - x1) AS side
    FROM (
        SELECT longitude, latitude FROM point_texts
        UNION SELECT longitude, latitude FROM lambert_points
        UNION SELECT longitude, latitude FROM features
        UNION SELECT longitude, latitude FROM property_sales
    )
    JOIN district_edges ON latitude >= least(y1, y2) AND latitude <= greatest(y1, y2)
)
GROUP BY ALL
HAVING count_if(latitude < greatest(y1, y2) AND side * (y2 - y1) > 0) % 2 = 1
   AND NOT bool_or(side = 0 AND longitude BETWEEN least(x1, x2) AND greatest(x1, x2))
