-- uses: stat_cells
WITH named AS (
    SELECT line_no, number AS valeur,
           TRY_CAST(regexp_replace(split_part(header, 'ardt', 1), '\D', '', 'g') AS BIGINT) AS district,
           CASE
               WHEN contains(header, 'ardt soumis') AND contains(header, 'NO2')
                   THEN coalesce(printf('arr_%02d_nb_personnes_no2', district), header)
               WHEN header = 'Nbre Parisiens soumis à dépassement VR PM2.5' THEN 'pm25_parisiens_depasse_vr'
               WHEN header = 'Nbre Parisiens soumis à dépassement VR NO2' THEN 'no2_parisiens_depasse_vr'
           END AS colonne
    FROM stat_cells
    WHERE file_name = 'air'
)
SELECT line_no, whole AS annee, colonne, valeur
FROM named
JOIN stat_cells USING (line_no)
WHERE file_name = 'air' AND header = 'Année' AND whole IS NOT NULL AND colonne IS NOT NULL
