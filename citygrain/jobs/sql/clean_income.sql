-- uses: stat_cells
SELECT code_iris, code_iris[1:5] AS code_commune,
       TRY_CAST(regexp_extract(code_iris[4:5], '\d\d') AS INTEGER) AS arrondissement,
       measures['DEC_MED21'] AS revenu_median, measures['DEC_TP6021'] AS taux_pauvrete,
       measures['DEC_Q121'] AS q1_revenu, measures['DEC_Q321'] AS q3_revenu,
       measures['DEC_D121'] AS d1_revenu, measures['DEC_D921'] AS d9_revenu,
       measures['DEC_RD21'] AS rapport_interdecile, measures['DEC_GI21'] AS indice_gini,
       measures['DEC_PIMP21'] AS part_imposition, measures['DEC_S80S2021'] AS ratio_s80_s20
FROM (
    SELECT max(field) FILTER (header = 'IRIS') AS code_iris,
           map_from_entries(list((header, comma_number))) AS measures
    FROM stat_cells
    WHERE file_name = 'income'
    GROUP BY line_no
)
WHERE starts_with(code_iris, '75') AND revenu_median IS NOT NULL
