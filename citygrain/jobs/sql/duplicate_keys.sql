WITH keyed (table_name, key_value, version) AS (
    SELECT 'property_sales', id_mutation, to_json(t) FROM property_sales t
    UNION ALL SELECT 'social_housing', id_livraison, to_json(t) FROM social_housing t
    UNION ALL SELECT 'monuments', id_monument, to_json(t) FROM monuments t
    UNION ALL SELECT 'trees', id_arbre::VARCHAR, to_json(t) FROM trees t
)
SELECT table_name, key_value, count(*) AS nb_rows, count(DISTINCT version) AS nb_versions
FROM keyed
WHERE key_value IS NOT NULL
GROUP BY ALL
HAVING count(*) > 1
