-- uses: meetings
SELECT id AS feature_id, other_id::INTEGER AS arrondissement FROM meetings WHERE other_layer = 'districts'
