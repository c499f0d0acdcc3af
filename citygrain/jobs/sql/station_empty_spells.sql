-- uses: poll_records
WITH readings AS (
    SELECT record ->> 'stationcode' AS id, polled_at, poll_id, arg_max(bikes, record_no) AS last_bikes
    FROM poll_records
    WHERE feed = 'bikes' AND id IS NOT NULL AND bikes IS NOT NULL
    GROUP BY ALL
), marked AS (
    SELECT *, (lag(last_bikes) OVER w = 0
               AND epoch_us(polled_at) - lag(epoch_us(polled_at)) OVER w <= 120000000) IS NOT TRUE AS starts
    FROM readings
    WINDOW w AS (PARTITION BY id ORDER BY polled_at, poll_id)
)
SELECT id, max(poll_id) FILTER (starts) AS first_poll_id, min(polled_at) AS spell_start,
       max(polled_at) AS spell_end, count(*) AS nb_readings
FROM (SELECT *, count_if(starts) OVER (PARTITION BY id ORDER BY polled_at, poll_id) AS spell FROM marked)
WHERE last_bikes = 0
GROUP BY id, spell
