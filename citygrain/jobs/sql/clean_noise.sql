-- uses: stat_cells
SELECT annee,
       (list_sum(all_day) / list_count(all_day) * 10)::BIGINT / 10 AS lden_moyen,
       (list_sum(night) / list_count(night) * 10)::BIGINT / 10 AS ln_moyen,
       'Paris (moyenne stations)' AS scope
FROM (
    SELECT max(whole) FILTER (header = 'Année') AS annee,
           list(number ORDER BY place) FILTER (regexp_matches(header, '[Ll]den')) AS all_day,
           list(number ORDER BY place) FILTER (regexp_matches(header, ' Ln |ln_')) AS night
    FROM stat_cells
    WHERE file_name = 'noise'
    GROUP BY line_no
)
WHERE lden_moyen IS NOT NULL
