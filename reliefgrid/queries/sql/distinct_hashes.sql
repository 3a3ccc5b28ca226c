-- The hashes that the lake holds.
SELECT DISTINCT record_hash FROM lake_records
