-- The waiting rows with their hash and audit columns.
SELECT * EXCLUDE (batch_id) FROM ($upload_records)
