-- uses: good_polls
SELECT poll_id, feed, polled_at, if(payload IS NULL, 'no_response', 'bad_body') AS reason, payload
FROM feed_polls
ANTI JOIN good_polls USING (poll_id)
