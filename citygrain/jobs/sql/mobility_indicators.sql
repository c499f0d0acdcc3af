-- uses: clean_districts, clean_transit_stations, clean_bike_stations, clean_cycle_lanes
SELECT arrondissement,
       (SELECT count(*) FROM clean_transit_stations WHERE arrondissement = d.arrondissement)
           AS nb_stations_transport,
       count(id_station) AS nb_stations_velib, coalesce(sum(capacity), 0)::BIGINT AS capacite_velib,
       (SELECT count(*) FROM clean_cycle_lanes WHERE arrondissement = d.arrondissement) AS nb_troncons_velo
FROM clean_districts d
LEFT JOIN (clean_bike_stations JOIN point_districts USING (longitude, latitude)) USING (arrondissement)
GROUP BY arrondissement
