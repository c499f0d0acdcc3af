-- uses: single_sales
WITH sales AS (
    FROM single_sales WHERE abs(longitude) <= 180 AND abs(latitude) <= 90
), candidates AS (
    SELECT s.id_mutation, c.id_mutation AS other, c.prix_m2 AS price, c.date_mutation AS day,
           2 * 6371008.8 * asin(least(1, sqrt(
               sin(radians(c.latitude - s.latitude) / 2) ** 2
               + cos(radians(s.latitude)) * cos(radians(c.latitude))
               * sin(radians(c.longitude - s.longitude) / 2) ** 2
           ))) AS distance_m
    FROM sales s
    JOIN sales c
      ON c.type_local = s.type_local
     AND c.nombre_pieces_principales IS NOT DISTINCT FROM s.nombre_pieces_principales
     AND s.date_mutation - c.date_mutation BETWEEN 1 AND 365
     AND c.latitude BETWEEN s.latitude - 0.01 AND s.latitude + 0.01
), nearest AS (
    SELECT *, row_number() OVER (PARTITION BY id_mutation ORDER BY distance_m, day DESC, other) AS place
    FROM candidates
    WHERE distance_m <= 1000
    QUALIFY place <= 5
)
SELECT id_mutation, prix_m2,
       coalesce(list(other ORDER BY place) FILTER (other IS NOT NULL), []) AS comparable_ids,
       median(price) AS prix_m2_comparable, prix_m2 / median(price) AS price_ratio
FROM sales
LEFT JOIN nearest USING (id_mutation)
GROUP BY id_mutation, prix_m2
