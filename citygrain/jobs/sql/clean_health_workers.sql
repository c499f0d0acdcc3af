-- uses: point_texts, point_districts
SELECT nom, profession, adresse, commune, code_insee, arrondissement, latitude, longitude
FROM health_workers
JOIN point_texts ON text = coordonnees
LEFT JOIN point_districts USING (longitude, latitude)
WHERE starts_with(code_insee, '75') AND latitude IS NOT NULL AND longitude IS NOT NULL
