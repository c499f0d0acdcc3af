-- uses: features, point_districts
SELECT feature_id, arrondissement, props ->> 'nom_gares' AS nom_station, props ->> 'mode' AS mode,
       props ->> 'res_com' AS ligne, longitude, latitude
FROM features
JOIN point_districts USING (longitude, latitude)
WHERE layer = 'transit_stations'
