-- Lake rows by the outcome of their hash's reviews.
WITH outcomes AS (
    SELECT
        record_hash,
        last(verdict ORDER BY reviewed_at, review_id) AS outcome,
        count(DISTINCT verdict) AS verdicts
    FROM record_reviews
    WHERE verdict IN ('accepted', 'rejected')
    GROUP BY record_hash
)
SELECT
    prov_code,
    validation_status,
    count(*) AS records,
    count(*) FILTER (outcome = 'accepted') AS accepted,
    count(*) FILTER (outcome = 'rejected') AS rejected,
    count(*) FILTER (outcome IS NULL) AS pending,
    count(*) FILTER (verdicts = 2) AS disputed
FROM lake_records
LEFT JOIN outcomes USING (record_hash)
GROUP BY ALL
