-- uses: poll_records
SELECT poll_id, p.polled_at, count(record_no) AS nb_stations,
       coalesce(sum(bikes), 0)::BIGINT AS total_velos_dispo,
       coalesce(sum(ebike), 0)::BIGINT AS total_electriques,
       coalesce(list({
           'id': record ->> 'stationcode', 'nom': record ->> 'name',
           'velos': coalesce(bikes, 0), 'places': coalesce(docks, 0)
       } ORDER BY record_no) FILTER (record_no <= 20), []) AS snapshot
FROM good_polls p
LEFT JOIN poll_records USING (poll_id)
WHERE p.feed = 'bikes'
GROUP BY ALL
