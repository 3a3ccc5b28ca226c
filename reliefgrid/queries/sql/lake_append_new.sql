-- The totals for each hash once the rows with unseen hashes have been added.
SELECT
    record_hash,
    count(*) AS records,
    sum(total_cost) AS total_cost,
    max(upload_timestamp) AS upload_timestamp,
    appended
FROM (
    SELECT *, false AS appended FROM lake_records
    UNION ALL BY NAME
    SELECT *, true AS appended FROM ($upload_records) ANTI JOIN lake_records USING (record_hash)
)
GROUP BY ALL
