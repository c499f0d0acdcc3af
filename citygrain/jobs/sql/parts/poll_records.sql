-- uses: good_polls
-- Every record of a good poll. A count is read only if it is written as a JSON integer.
SELECT poll_id, feed, polled_at, record_no, record,
       counts[1] AS bikes, counts[2] AS docks, counts[3] AS capacity, counts[4] AS mechanical,
       counts[5] AS ebike, counts[6] AS passages,
       TRY_CAST(record ->> '$.coordonnees_geo.lon' AS DOUBLE) AS longitude,
       TRY_CAST(record ->> '$.coordonnees_geo.lat' AS DOUBLE) AS latitude
FROM (
    SELECT *, [
        TRY_CAST(regexp_extract(value::VARCHAR, '^-?\d+$') AS BIGINT)
        FOR value IN json_extract(record, [
            'numbikesavailable', 'numdocksavailable', 'capacity', 'mechanical', 'ebike', 'comptage_horaire'
        ])
    ] AS counts
    FROM (
        SELECT poll_id, feed, polled_at, unnest(records) AS record,
               generate_subscripts(records, 1)::INTEGER AS record_no
        FROM good_polls
    )
)
