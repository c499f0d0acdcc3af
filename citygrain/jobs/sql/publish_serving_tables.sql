-- uses: clean_districts, clean_sales, clean_rents, clean_social_housing, clean_income, clean_blocks
SELECT 'gold_arrondissements' AS table_name, count(*) AS nb_rows FROM clean_districts
UNION ALL SELECT 'geo_arrondissements', count(*) FROM clean_districts
UNION ALL SELECT 'dvf_transactions', count(*) FROM clean_sales
UNION ALL SELECT 'loyers_reference', count(*) FROM clean_rents
UNION ALL SELECT 'logements_sociaux', count(*) FROM clean_social_housing
UNION ALL SELECT 'filosofi_revenus', count(*) FROM clean_income
UNION ALL SELECT 'geo_iris', count(*) FROM clean_blocks
UNION ALL SELECT 'gold_iris', count(*) FROM clean_blocks
