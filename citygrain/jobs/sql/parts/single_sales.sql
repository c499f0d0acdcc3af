-- uses: clean_sales
-- The dated and located sales that are the only kept row of their deed.
SELECT *
FROM (FROM clean_sales QUALIFY count(*) OVER (PARTITION BY id_mutation) = 1)
WHERE date_mutation IS NOT NULL AND isfinite(longitude) AND isfinite(latitude)
