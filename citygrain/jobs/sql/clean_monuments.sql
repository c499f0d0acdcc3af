-- uses: point_texts, point_districts
SELECT id_monument, nom, adresse, nature_protection, type_protection, date_protection, siecle,
       arrondissement, latitude, longitude
FROM monuments
JOIN point_texts ON text = coordonnees
LEFT JOIN point_districts USING (longitude, latitude)
WHERE departement = '75' AND coordonnees != ''
