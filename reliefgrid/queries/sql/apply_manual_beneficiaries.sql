-- The lake rows that take a hand-counted number of beneficiaries.
WITH entries AS (
    SELECT record_hash, review_id, entered_beneficiaries
    FROM record_reviews
    WHERE entered_beneficiaries > 0
    QUALIFY row_number() OVER (
        PARTITION BY record_hash ORDER BY reviewed_at DESC, review_id DESC) = 1
)
SELECT
    record_hash, review_id, source_filename, source_row_number, unit, item_count,
    entered_beneficiaries AS beneficiaries,
    lake.total_cost AS old_total_cost,
    if(regexp_full_match(upper(unit), '$space*(PESOS|PHP|CASH|PESO)$space*'),
        entered_beneficiaries * activity_costing, lake.total_cost) AS total_cost
FROM lake_records lake
JOIN entries USING (record_hash)
WHERE lake.beneficiaries IS NULL
