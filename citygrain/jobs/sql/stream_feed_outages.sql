-- uses: good_polls
WITH gaps AS (
    SELECT feed, polled_at,
           (epoch_us(polled_at) - lag(epoch_us(polled_at)) OVER (PARTITION BY feed ORDER BY polled_at))
               / 1e6 AS gap_s
    FROM good_polls
)
SELECT feed, min(polled_at) AS run_start, max(polled_at) AS run_end, count(*) AS nb_polls,
       max(gap_s) FILTER (gap_s > 120) AS outage_before_s
FROM (SELECT *, count(*) FILTER (gap_s > 120) OVER (PARTITION BY feed ORDER BY polled_at) AS run FROM gaps)
GROUP BY feed, run
