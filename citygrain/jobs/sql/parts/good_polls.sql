-- The polls whose payload is a JSON object with an array, a null or nothing under "results".
SELECT poll_id, feed, polled_at, coalesce(json_extract(body, '$.results[*]'), []) AS records
FROM (SELECT *, TRY_CAST(payload AS JSON) AS body FROM feed_polls)
WHERE json_type(body) = 'OBJECT' AND coalesce(json_type(body, '$.results'), 'NULL') IN ('ARRAY', 'NULL')
