-- The waiting rows whose hash the lake has.
SELECT * FROM ($upload_records) WHERE record_hash IN ($distinct_hashes)
