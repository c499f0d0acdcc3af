-- uses: ranked_polls
SELECT feed, recency, poll_id,
       strftime(make_timestamp(epoch_us(polled_at)), '%Y-%m-%dT%H:%M:%S')
           || if(epoch_us(polled_at) % 1000000 = 0, '', printf('.%06d', epoch_us(polled_at) % 1000000))
           AS polled_at_iso,
       nb_records, count(*) OVER (PARTITION BY feed) AS nb_documents
FROM ranked_polls
QUALIFY recency <= 3
