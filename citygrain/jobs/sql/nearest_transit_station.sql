-- uses: clean_sales, clean_transit_stations
WITH distances AS (
    SELECT p.longitude, p.latitude, t.feature_id AS station_id,
           2 * 6371008.8 * asin(sqrt(
               sin(radians(t.latitude - p.latitude) / 2) ** 2
               + cos(radians(p.latitude)) * cos(radians(t.latitude))
               * sin(radians(t.longitude - p.longitude) / 2) ** 2
           )) AS distance_m
    FROM (SELECT DISTINCT longitude, latitude FROM clean_sales WHERE abs(longitude) <= 180) p
    JOIN clean_transit_stations t ON t.latitude BETWEEN p.latitude - 0.01 AND p.latitude + 0.01
), nearest AS (
    SELECT * FROM distances
    WHERE distance_m <= 1000
    QUALIFY row_number() OVER (PARTITION BY longitude, latitude ORDER BY distance_m, station_id) = 1
)
SELECT id_mutation, prix_m2, longitude, latitude, station_id, distance_m
FROM clean_sales
LEFT JOIN nearest USING (longitude, latitude)
