-- The label and status of each delivery.
SELECT
    source_id, row_no, col_no, map_ord, unmapped,
    if(unmapped, raw_item_name, materials) AS materials_service,
    CASE
        WHEN duplicate_flag = 'DUPLICATE MAPPING' THEN 'Check - Duplicate Mapping'
        WHEN unmapped AND beneficiaries IS NULL THEN 'Check'
        WHEN unmapped THEN 'Check Mapping'
        WHEN beneficiaries IS NULL THEN 'Check Beneficiaries'
        ELSE 'For Validation'
    END AS validation_status
FROM ($deliveries)
