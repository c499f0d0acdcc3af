-- uses: poll_records, district_edges
WITH inside AS (
    SELECT longitude, latitude, arrondissement
    FROM (
        SELECT *, (x2 - x1) * (latitude - y1) - (y2 - y1) * (longitude - x1) AS side
        FROM (SELECT DISTINCT longitude, latitude FROM poll_records)
        JOIN district_edges ON latitude >= least(y1, y2) AND latitude <= greatest(y1, y2)
    )
    GROUP BY ALL
    HAVING count_if(latitude < greatest(y1, y2) AND side * (y2 - y1) > 0) % 2 = 1
       AND NOT bool_or(side = 0 AND longitude BETWEEN least(x1, x2) AND greatest(x1, x2))
)
SELECT to_timestamp(floor(epoch(polled_at) / 3600) * 3600) AS hour_start, arrondissement,
       count(*) AS nb_readings, count(*) FILTER (bikes = 0) AS nb_empty, avg(bikes) AS velos_moyen
FROM poll_records
LEFT JOIN (
    SELECT longitude, latitude, min(arrondissement) AS arrondissement FROM inside GROUP BY ALL
) USING (longitude, latitude)
WHERE feed = 'bikes' AND bikes IS NOT NULL
GROUP BY ALL
