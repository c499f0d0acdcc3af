-- uses: point_texts, feature_edges
WITH inside AS (
    SELECT text AS geo_point_2d, feature_id
    FROM (
        SELECT *, (x2 - x1) * (latitude - y1) - (y2 - y1) * (longitude - x1) AS side
        FROM point_texts
        JOIN feature_edges ON latitude >= least(y1, y2) AND latitude <= greatest(y1, y2)
        WHERE layer = 'green_spaces' AND text IN (SELECT geo_point_2d FROM trees)
    )
    GROUP BY ALL
    HAVING count_if(latitude < greatest(y1, y2) AND side * (y2 - y1) > 0) % 2 = 1
       AND NOT bool_or(side = 0 AND longitude BETWEEN least(x1, x2) AND greatest(x1, x2))
)
SELECT feature_id, count(id_arbre) AS nb_arbres, count(*) FILTER (remarquable = 'OUI') AS nb_remarquables,
       count(DISTINCT genre) AS nb_genres
FROM features
LEFT JOIN (inside JOIN trees USING (geo_point_2d)) USING (feature_id)
WHERE layer = 'green_spaces'
GROUP BY ALL
