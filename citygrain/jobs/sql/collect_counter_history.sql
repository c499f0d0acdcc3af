-- uses: poll_records
SELECT poll_id, p.polled_at, count(record_no) AS nb_compteurs,
       coalesce(sum(passages), 0)::BIGINT AS total_passages,
       coalesce(list({
           'id_compteur': record ->> 'id_compteur', 'nom_compteur': record ->> 'nom_compteur',
           'date': record ->> 'date', 'comptage_horaire': passages,
           'coordonnees_geo': if(
               json_type(record, 'coordonnees_geo') = 'OBJECT', {'lon': longitude, 'lat': latitude}, NULL
           )
       } ORDER BY record_no) FILTER (record_no <= 20), []) AS data
FROM good_polls p
LEFT JOIN poll_records USING (poll_id)
WHERE p.feed = 'counters'
GROUP BY ALL
