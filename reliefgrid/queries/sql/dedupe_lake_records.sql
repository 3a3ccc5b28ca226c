-- The copy that is kept of each delivery, and how many others there are.
SELECT
    record_hash, place_name, implementing_partner, sector_cluster,
    upload_timestamp, source_filename, source_row_number, total_cost,
    count(*) OVER copies - 1 AS removed
FROM lake_records
WINDOW copies AS (PARTITION BY record_hash, place_name, implementing_partner, sector_cluster)
QUALIFY row_number() OVER (copies ORDER BY
    upload_timestamp DESC, source_filename NULLS LAST, source_row_number NULLS LAST,
    total_cost DESC) = 1
