-- uses: good_polls
-- What each feed store holds per UTC day once all polls are collected, whatever its files are.
SELECT CASE WHEN records IS NULL THEN 'rejects' ELSE feed END AS store,
       DATE '1970-01-01' + floor(epoch(polled_at) / 86400)::INT AS jour,
       count(*) AS nb_rows, coalesce(sum(len(records)), 0)::BIGINT AS nb_records,
       to_timestamp(0) + to_microseconds(epoch_us(min(polled_at))) AS first_at,
       to_timestamp(0) + to_microseconds(epoch_us(max(polled_at))) AS last_at,
       jour < max(jour) OVER () AS closed
FROM feed_polls
LEFT JOIN good_polls USING (feed, poll_id, polled_at)
WHERE records IS NULL OR feed IN ('bikes', 'air', 'counters')
GROUP BY store, jour
