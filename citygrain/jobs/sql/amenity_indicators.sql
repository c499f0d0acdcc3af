-- uses: clean_districts, clean_facilities, clean_restaurants, clean_monuments
SELECT arrondissement,
       count(*) FILTER (domaine = 'Commerces') AS nb_commerces,
       count(*) FILTER (domaine = 'Santé et action sociale') AS nb_sante,
       count(*) FILTER (domaine = 'Enseignement') AS nb_scolaire,
       (SELECT count(*) FROM clean_restaurants WHERE arrondissement = d.arrondissement) AS nb_restos_bars,
       (SELECT count(*) FROM clean_monuments WHERE arrondissement = d.arrondissement) AS nb_monuments
FROM clean_districts d
LEFT JOIN clean_facilities USING (arrondissement)
GROUP BY arrondissement
