-- uses: rebuild_all_layers
SELECT dataset, nb_rows
FROM rebuild_all_layers
WHERE dataset IN (
    'bike_stations', 'districts', 'blocks', 'green_spaces', 'transit_stations', 'facilities',
    'monuments', 'restaurants', 'health_workers', 'cycle_lanes'
)
