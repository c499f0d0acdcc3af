-- Map features with their properties, their point if they are one, and else their paths or rings.
SELECT feature_id, layer, TRY_CAST(props_json AS JSON) AS props,
       if(kind = 'Point', TRY_CAST(coordinates AS DOUBLE[])[1], NULL) AS longitude,
       if(kind = 'Point', TRY_CAST(coordinates AS DOUBLE[])[2], NULL) AS latitude,
       CASE
           WHEN kind = 'LineString' THEN [TRY_CAST(coordinates AS DOUBLE[][])]
           WHEN kind IN ('MultiLineString', 'Polygon') THEN TRY_CAST(coordinates AS DOUBLE[][][])
           WHEN kind = 'MultiPolygon' THEN flatten(TRY_CAST(coordinates AS DOUBLE[][][][]))
       END AS paths
FROM (
    SELECT *, TRY_CAST(geom_json AS JSON) ->> 'type' AS kind,
           TRY_CAST(geom_json AS JSON) -> 'coordinates' AS coordinates
    FROM map_features
)
