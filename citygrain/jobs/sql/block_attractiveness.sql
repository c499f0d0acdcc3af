-- uses: clean_blocks, point_blocks, clean_facilities, clean_restaurants, clean_monuments
WITH counts AS (
    SELECT code_iris,
           count(*) FILTER (domaine = 'Commerces') AS nb_commerces,
           count(*) FILTER (domaine = 'Santé et action sociale') AS nb_sante,
           count(*) FILTER (domaine = 'Enseignement') AS nb_scolaire,
           count(feature_id) AS nb_restos_bars, count(id_monument) AS nb_monuments
    FROM clean_blocks
    LEFT JOIN ((
        SELECT longitude, latitude, domaine FROM clean_facilities
        UNION ALL BY NAME SELECT longitude, latitude, feature_id FROM clean_restaurants
        UNION ALL BY NAME SELECT longitude, latitude, id_monument FROM clean_monuments
    ) JOIN point_blocks USING (longitude, latitude)) USING (code_iris)
    GROUP BY ALL
), scaled AS (
    SELECT code_iris, input,
           coalesce(((x - min(x) OVER w) / nullif(max(x) OVER w - min(x) OVER w, 0) * 100 * 10)::BIGINT / 10, 50) AS n
    FROM (UNPIVOT counts ON COLUMNS(* EXCLUDE code_iris) INTO NAME input VALUE x)
    WINDOW w AS (PARTITION BY input)
)
SELECT counts.*,
       ((n['nb_commerces'] * 0.25 + n['nb_restos_bars'] * 0.2 + n['nb_scolaire'] * 0.25
           + n['nb_sante'] * 0.2 + n['nb_monuments'] * 0.1) * 10)::BIGINT / 10 AS score_iau
FROM counts
JOIN (SELECT code_iris, map_from_entries(list((input, n))) AS n FROM scaled GROUP BY ALL) USING (code_iris)
