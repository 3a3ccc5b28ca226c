-- The waiting rows whose hash the lake lacks.
SELECT * FROM ($upload_records) WHERE record_hash NOT IN ($distinct_hashes)
