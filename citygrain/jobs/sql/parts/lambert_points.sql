-- Every Lambert-93 position in degrees, by fixed-point iteration on the isometric latitude.
SELECT x, y,
       3 + degrees(atan2(x - 700000, 12655612.049876 - y)) / 0.7256077650532670 AS longitude,
       degrees(list_reduce(
           [0::DOUBLE FOR step IN range(10)],
           lambda phi, step: atan(sinh(
               isometric + 0.0818191910428158 * atanh(0.0818191910428158 * sin(phi))
           ))
       )) AS latitude
FROM (
    SELECT x, y,
           -ln(sqrt((x - 700000) ** 2 + (12655612.049876 - y) ** 2) / 11754255.426096)
               / 0.7256077650532670 AS isometric
    FROM (
        SELECT lambert_x AS x, lambert_y AS y FROM facilities
        UNION SELECT unnest(flatten(rings), recursive := true) FROM census_blocks
    )
    WHERE isfinite(x) AND isfinite(y)
)
