-- Every "lat, lon" text of the registers, with the numbers it holds.
SELECT text, numbers[1] AS latitude, numbers[2] AS longitude
FROM (
    SELECT text, [
        TRY_CAST(regexp_extract(piece, '^ *([+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d\d?)?) *$', 1) AS DOUBLE)
        FOR piece IN string_split(text, ',')
    ] AS numbers
    FROM (
        SELECT geo_point_2d AS text FROM rents
        UNION SELECT geo_point_2d FROM social_housing
        UNION SELECT geo_point_2d FROM trees
        UNION SELECT coordonnees FROM monuments
        UNION SELECT coordonnees FROM health_workers
    )
)
