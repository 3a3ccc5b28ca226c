-- The lake's own columns after all uploads.
SELECT * EXCLUDE (batch_id) FROM ($upserted_lake)
