-- uses: amenity_indicators, green_indicators, mobility_indicators, income_indicators
WITH inputs AS (
    SELECT arrondissement, nom_arrondissement, nb_commerces, nb_restos_bars, nb_scolaire, nb_sante,
           nb_monuments, surface_verte_m2, nb_arbres, nb_pros_sante, nb_stations_transport,
           capacite_velib, nb_troncons_velo, coalesce(taux_pauvrete, 0) AS taux_pauvrete,
           coalesce(revenu_median, 0) AS revenu_median
    FROM clean_districts
    JOIN amenity_indicators USING (arrondissement)
    JOIN green_indicators USING (arrondissement)
    JOIN mobility_indicators USING (arrondissement)
    LEFT JOIN income_indicators USING (arrondissement)
), scaled AS (
    SELECT arrondissement, input,
           coalesce(((x - min(x) OVER w) / nullif(max(x) OVER w - min(x) OVER w, 0) * 100 * 10)::BIGINT / 10, 50) AS n
    FROM (
        UNPIVOT (SELECT arrondissement, COLUMNS(* EXCLUDE (arrondissement, nom_arrondissement))::DOUBLE FROM inputs)
        ON COLUMNS(* EXCLUDE arrondissement) INTO NAME input VALUE x
    )
    WINDOW w AS (PARTITION BY input)
), inverted AS (
    SELECT arrondissement, 'not_poor' AS input,
           coalesce(((x - min(x) OVER ()) / nullif(max(x) OVER () - min(x) OVER (), 0) * 100 * 10)::BIGINT / 10, 50) AS n
    FROM (SELECT arrondissement, 100 - n AS x FROM scaled WHERE input = 'taux_pauvrete')
), by_district AS (
    SELECT arrondissement, map_from_entries(list((input, n))) AS n
    FROM (SELECT * FROM scaled UNION ALL SELECT * FROM inverted)
    GROUP BY ALL
)
SELECT arrondissement, nom_arrondissement,
       ((n['nb_commerces'] * 0.25 + n['nb_restos_bars'] * 0.2 + n['nb_scolaire'] * 0.25
           + n['nb_sante'] * 0.2 + n['nb_monuments'] * 0.1) * 10)::BIGINT / 10 AS score_iau,
       ((n['surface_verte_m2'] * 0.4 + n['nb_arbres'] * 0.3
           + n['nb_pros_sante'] * 0.3) * 10)::BIGINT / 10 AS score_iqv,
       ((n['nb_stations_transport'] * 0.4 + n['capacite_velib'] * 0.3
           + n['nb_troncons_velo'] * 0.3) * 10)::BIGINT / 10 AS score_imm,
       ((n['not_poor'] * 0.5 + n['revenu_median'] * 0.5) * 10)::BIGINT / 10 AS score_ist,
       inputs.* EXCLUDE (arrondissement, nom_arrondissement)
FROM inputs
JOIN by_district USING (arrondissement)
