-- uses: features, point_districts
SELECT feature_id, arrondissement, props ->> 'name' AS name, props ->> 'type' AS type,
       props ->> 'cuisine' AS cuisine, longitude, latitude
FROM features
JOIN point_districts USING (longitude, latitude)
WHERE layer = 'restaurants'
