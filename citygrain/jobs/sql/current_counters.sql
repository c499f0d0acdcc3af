-- uses: poll_records, ranked_polls
SELECT record_no, polled_at, record ->> 'id_compteur' AS id_compteur,
       record ->> 'nom_compteur' AS nom_compteur, record ->> 'date' AS date,
       passages AS comptage_horaire, longitude, latitude
FROM poll_records
WHERE poll_id = (SELECT poll_id FROM ranked_polls WHERE feed = 'counters' AND recency = 1)
