-- uses: meetings
SELECT id AS lane_id, other_id AS green_space_id
FROM meetings
WHERE layer = 'cycle_lanes' AND other_layer = 'green_spaces'
