SELECT TRY_CAST(regexp_extract(c_ar, '^ *([+-]?\d+) *$', 1) AS INTEGER) AS arrondissement, *,
       CASE try(geom_json ->> 'type')
           WHEN 'Polygon' THEN [TRY_CAST(geom_json -> 'coordinates' AS DOUBLE[][][])]
           WHEN 'MultiPolygon' THEN TRY_CAST(geom_json -> 'coordinates' AS DOUBLE[][][][])
       END AS polygons
FROM districts
WHERE arrondissement IS NOT NULL
