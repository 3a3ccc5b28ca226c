-- The facts with their taxonomy.
SELECT
    source_id, row_no, col_no, map_ord, raw_item_name, item_count,
    sector, sub_sector, activity, materials, unit
FROM ($deliveries)
