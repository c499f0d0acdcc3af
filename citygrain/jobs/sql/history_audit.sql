-- uses: ranked_polls, collect_bike_history
SELECT feed, count(poll_id) AS nb_documents,
       strftime(make_timestamp(epoch_us(min(p.polled_at))), '%Y-%m-%d %H:%M:%S') AS first_at,
       strftime(make_timestamp(epoch_us(max(p.polled_at))), '%Y-%m-%d %H:%M:%S') AS last_at,
       max(nb_records) FILTER (recency = 1) AS latest_nb_records,
       max(total_velos_dispo) FILTER (recency = 1) AS latest_velos_dispo
FROM (SELECT unnest(['bikes', 'air', 'counters']) AS feed)
LEFT JOIN ranked_polls p USING (feed)
LEFT JOIN collect_bike_history USING (poll_id)
GROUP BY ALL
UNION ALL BY NAME SELECT 'total' AS feed, count(*) AS nb_documents FROM ranked_polls
