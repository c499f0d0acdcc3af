-- uses: poll_records
SELECT record ->> 'stationcode' AS id, record ->> 'name' AS nom, coalesce(bikes, 0) AS velos_dispo,
       coalesce(docks, 0) AS places_dispo, coalesce(capacity, 0) AS capacite, polled_at, poll_id
FROM poll_records
WHERE feed = 'bikes' AND id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY id ORDER BY polled_at DESC, poll_id DESC, record_no DESC) = 1
