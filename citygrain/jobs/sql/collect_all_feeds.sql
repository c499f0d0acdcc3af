-- uses: good_polls
SELECT feed, count(records) AS nb_documents, count(poll_id) - count(records) AS nb_rejected,
       coalesce(sum(len(records)), 0)::BIGINT AS nb_records
FROM (SELECT unnest(['bikes', 'air', 'counters']) AS feed)
LEFT JOIN feed_polls USING (feed)
LEFT JOIN good_polls USING (feed, poll_id)
GROUP BY ALL
