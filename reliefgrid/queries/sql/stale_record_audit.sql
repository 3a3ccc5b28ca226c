-- The rows of the upserted lake that are older than the last upload of their file.
WITH last_upload AS (
    SELECT source_filename, source_row_number, materials_service, batch_id, submitted_at
    FROM report_batches
    WHERE source_filename <> 'Unknown'
    QUALIFY rank() OVER (PARTITION BY source_filename ORDER BY submitted_at DESC, batch_id DESC) = 1
)
SELECT
    record_hash, source_filename, source_row_number, materials_service, item_count, total_cost,
    upload_timestamp, batch_id, submitted_at,
    if(EXISTS (
        FROM last_upload AS sent
        WHERE sent.source_filename = lake.source_filename
            AND sent.source_row_number IS NOT DISTINCT FROM lake.source_row_number
            AND sent.materials_service IS NOT DISTINCT FROM lake.materials_service
    ), 'changed', 'missing') AS reason
FROM ($lake_upsert) AS lake
JOIN (SELECT DISTINCT source_filename, batch_id, submitted_at FROM last_upload) USING (source_filename)
WHERE submitted_at > upload_timestamp
