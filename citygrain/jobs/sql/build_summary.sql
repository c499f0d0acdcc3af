-- uses: clean_rents, clean_social_housing, clean_green_spaces, clean_bike_stations, block_prices
SELECT (SELECT count(*) FROM clean_sales) AS nb_sales,
       (SELECT min(annee) FROM clean_sales) AS sales_first_year,
       (SELECT max(annee) FROM clean_sales) AS sales_last_year,
       (SELECT list_sort(list_distinct(coalesce(list(annee), []))) FROM clean_rents) AS rent_years,
       (SELECT median(loyer_ref) FROM clean_rents) AS loyer_ref_median,
       (SELECT coalesce(sum(nb_logements), 0)::BIGINT FROM clean_social_housing) AS nb_logements_sociaux,
       (SELECT coalesce(sum(surface_m2), 0) / 10000 FROM clean_green_spaces) AS green_hectares,
       (SELECT coalesce(sum(capacity), 0)::BIGINT FROM clean_bike_stations) AS bike_capacity,
       (SELECT median(prix_m2_median) FROM block_prices) AS block_price_median,
       (SELECT count(*) - count(prix_m2_median) FROM block_prices) AS nb_blocks_without_price
