-- uses: features
SELECT feature_id, props ->> 'stationcode' AS id_station, props ->> 'name' AS nom_station,
       TRY_CAST(props ->> 'capacity' AS INTEGER) AS capacity,
       props ->> 'nom_arrondissement_communes' AS arrondissement_nom,
       props ->> 'code_insee_commune' AS code_insee_commune, longitude, latitude
FROM features
WHERE layer = 'bike_stations' AND starts_with(code_insee_commune, '75')
