-- uses: poll_records
WITH readings AS (
    SELECT record ->> 'id_compteur' AS id_compteur,
           epoch_us(TRY_CAST(record ->> 'date' AS TIMESTAMPTZ)) AS instant, passages
    FROM poll_records
    WHERE feed = 'counters' AND id_compteur IS NOT NULL AND passages IS NOT NULL
      AND instant IS NOT NULL AND regexp_matches(record ->> 'date', 'T.*[Z+-]')
    QUALIFY row_number() OVER (
        PARTITION BY id_compteur, instant ORDER BY polled_at DESC, poll_id DESC, record_no DESC
    ) = 1
)
SELECT id_compteur, make_timestamp(instant)::DATE AS jour, count(*) AS nb_readings,
       sum(passages)::BIGINT AS total_passages, max(passages) AS peak_passages
FROM readings
GROUP BY ALL
