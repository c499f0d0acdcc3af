-- uses: clean_districts, clean_green_spaces, clean_trees, clean_health_workers
SELECT arrondissement, count(g.nom) AS nb_espaces_verts,
       coalesce(sum(g.surface_m2), 0) AS surface_verte_m2,
       (SELECT count(*) FROM clean_trees WHERE arrondissement = d.arrondissement) AS nb_arbres,
       (SELECT count(*) FROM clean_health_workers WHERE arrondissement = d.arrondissement) AS nb_pros_sante
FROM clean_districts d
LEFT JOIN clean_green_spaces g USING (arrondissement)
GROUP BY arrondissement
