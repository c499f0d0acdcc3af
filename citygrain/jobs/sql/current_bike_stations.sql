-- uses: poll_records, ranked_polls
SELECT record_no, polled_at, record ->> 'stationcode' AS id, record ->> 'name' AS nom,
       coalesce(bikes, 0) AS velos_dispo, coalesce(docks, 0) AS places_dispo,
       coalesce(capacity, 0) AS capacite, coalesce(mechanical, 0) AS mecanique,
       coalesce(ebike, 0) AS electrique, longitude, latitude,
       record ->> 'nom_arrondissement_communes' AS arrondissement
FROM poll_records
WHERE poll_id = (SELECT poll_id FROM ranked_polls WHERE feed = 'bikes' AND recency = 1)
