-- The waiting rows as lake rows, still with their batch.
SELECT
    sha256(concat(
        strftime(start_date, '%Y-%m-%d %H:%M:%S'), '|', province, '|', municipality_city, '|',
        barangay, '|', activity, '|', materials_service, '|',
        item_count::VARCHAR::DECIMAL(38, 6))) AS record_hash,
    $report_columns,
    submitted_at AS upload_timestamp,
    coalesce(submitted_by, 'Unknown') AS uploaded_by,
    'consolidated' AS batch_label,
    submitted_at AS last_updated,
    batch_id
FROM report_batches
