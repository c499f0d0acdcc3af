-- uses: good_polls
SELECT poll_id, feed, polled_at, len(records) AS nb_records,
       row_number() OVER (PARTITION BY feed ORDER BY polled_at DESC, poll_id DESC)::INTEGER AS recency
FROM good_polls
WHERE feed IN ('bikes', 'air', 'counters')
