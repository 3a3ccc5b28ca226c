-- Each reviewed hash's latest verdict.
SELECT
    record_hash,
    count(DISTINCT review_id) AS reviews,
    last(r.verdict ORDER BY r.reviewed_at, review_id) FILTER (r.verdict IS NOT NULL) AS verdict,
    last(r.reviewer ORDER BY r.reviewed_at, review_id) FILTER (r.verdict IS NOT NULL) AS reviewer,
    max(r.reviewed_at) FILTER (r.verdict IS NOT NULL) AS reviewed_at,
    (SELECT count(*) FROM lake_records l WHERE l.record_hash = r.record_hash) AS lake_rows
FROM record_reviews r
GROUP BY record_hash
