-- The lake after all uploads: each hash keeps the rows of the last upload that has it.
SELECT *
FROM (SELECT * FROM ($upload_records) UNION ALL BY NAME SELECT * FROM lake_records)
QUALIFY rank() OVER (
    PARTITION BY record_hash
    ORDER BY if(batch_id IS NULL, NULL, upload_timestamp) DESC NULLS LAST, batch_id DESC) = 1
