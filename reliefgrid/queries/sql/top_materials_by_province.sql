-- The five items with most records in each province.
SELECT
    prov_code,
    row_number() OVER (PARTITION BY prov_code ORDER BY count(*) DESC, materials_service)::INT
        AS item_rank,
    materials_service,
    count(*) AS records,
    sum(item_count) AS item_count,
    sum(total_cost) AS total_cost
FROM lake_records
WHERE prov_code IS NOT NULL AND materials_service IS NOT NULL
GROUP BY prov_code, materials_service
QUALIFY item_rank <= 5
