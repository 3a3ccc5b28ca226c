-- Each upload's rows, split by whether the lake or an earlier upload has their hash.
WITH judged AS (
    SELECT
        batch_id,
        upload_timestamp AS submitted_at,
        record_hash IN (SELECT record_hash FROM lake_records)
            OR rank() OVER (PARTITION BY record_hash ORDER BY upload_timestamp, batch_id) > 1
            AS is_known
    FROM ($upload_records)
)
SELECT
    batch_id,
    submitted_at,
    count(*) AS affected_rows,
    count(*) FILTER (NOT is_known) AS new_rows,
    count(*) FILTER (is_known) AS updated_rows
FROM judged
GROUP BY ALL
