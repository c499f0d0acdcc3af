-- uses: clean_rents
SELECT arrondissement, annee, (median(loyer_ref) * 100)::BIGINT / 100 AS loyer_ref_median,
       (median(loyer_max) * 100)::BIGINT / 100 AS loyer_max_median
FROM clean_rents
WHERE arrondissement IS NOT NULL AND annee = (SELECT max(annee) FROM clean_rents)
GROUP BY ALL
