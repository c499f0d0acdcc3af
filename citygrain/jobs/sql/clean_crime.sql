-- uses: stat_cells
SELECT annee, indicateur, arg_min(rate, line_no) AS taux_pour_mille, departement
FROM (
    SELECT line_no,
           max(field) FILTER (header = 'Code_departement') AS departement,
           max(whole) FILTER (header = 'annee') AS annee,
           max(field) FILTER (header = 'indicateur') AS indicateur,
           max(comma_number) FILTER (header = 'taux_pour_mille') AS rate
    FROM stat_cells
    WHERE file_name = 'crime'
    GROUP BY line_no
)
WHERE departement = '75' AND annee IS NOT NULL AND indicateur IS NOT NULL AND rate IS NOT NULL
GROUP BY ALL
