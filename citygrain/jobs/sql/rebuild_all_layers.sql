-- uses: clean_sales, clean_rents, clean_social_housing, clean_income, clean_crime, clean_noise
-- uses: clean_air_quality, clean_trees, clean_bike_stations, clean_districts, clean_blocks
-- uses: clean_green_spaces, clean_transit_stations, clean_facilities, clean_monuments
-- uses: clean_restaurants, clean_health_workers, clean_cycle_lanes
SELECT 'silver' AS layer, 'sales' AS dataset, count(*) AS nb_rows FROM clean_sales
UNION ALL SELECT 'silver', 'rents', count(*) FROM clean_rents
UNION ALL SELECT 'silver', 'social_housing', count(*) FROM clean_social_housing
UNION ALL SELECT 'silver', 'income', count(*) FROM clean_income
UNION ALL SELECT 'silver', 'crime', count(DISTINCT annee) FROM clean_crime
UNION ALL SELECT 'silver', 'noise', count(*) FROM clean_noise
UNION ALL SELECT 'silver', 'air_quality', count(DISTINCT line_no) FROM clean_air_quality
UNION ALL SELECT 'silver', 'trees', count(*) FROM clean_trees
UNION ALL SELECT 'silver', 'bike_stations', count(*) FROM clean_bike_stations
UNION ALL SELECT 'silver', 'districts', count(*) FROM clean_districts
UNION ALL SELECT 'silver', 'blocks', count(*) FROM clean_blocks
UNION ALL SELECT 'silver', 'green_spaces', count(*) FROM clean_green_spaces
UNION ALL SELECT 'silver', 'transit_stations', count(*) FROM clean_transit_stations
UNION ALL SELECT 'silver', 'facilities', count(*) FROM clean_facilities
UNION ALL SELECT 'silver', 'monuments', count(*) FROM clean_monuments
UNION ALL SELECT 'silver', 'restaurants', count(*) FROM clean_restaurants
UNION ALL SELECT 'silver', 'health_workers', count(*) FROM clean_health_workers
UNION ALL SELECT 'silver', 'cycle_lanes', count(*) FROM clean_cycle_lanes
UNION ALL SELECT 'gold', 'district_scorecard', count(*) FROM clean_districts
UNION ALL SELECT 'gold', 'block_prices', count(*) FROM clean_blocks
UNION ALL SELECT 'documents', 'district_profiles', count(*) FROM clean_districts
UNION ALL SELECT 'documents', 'source_catalog', count(*) FROM stat_lines
    WHERE file_name = 'catalog' AND line_no > 1
