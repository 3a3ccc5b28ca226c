-- The rows with at least ten times their item's median count.
SELECT
    record_hash, source_filename, source_row_number, materials_service, unit, item_count,
    median(item_count) OVER item AS median_count,
    item_count / median_count AS times_median
FROM lake_records
WINDOW item AS (PARTITION BY materials_service, unit)
QUALIFY count(*) OVER item >= 5 AND median_count > 0 AND item_count >= 10 * median_count
