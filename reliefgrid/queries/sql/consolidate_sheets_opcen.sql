-- The daily operations report of all hosted sheets.
SELECT
    start_date AS activity_date,
    NULL::VARCHAR AS region_name,
    province,
    chapter,
    municipality,
    barangay,
    place_name AS exact_location,
    NULL::VARCHAR AS service,
    if(no_sector, raw_item_name, activity) AS intervention_type,
    item_count AS qty,
    unit,
    comments AS menu,
    NULL::VARCHAR AS meals,
    donor AS partners,
    NULL::VARCHAR AS plate_number,
    NULL::VARCHAR AS vehicle,
    NULL::DOUBLE AS latitude,
    NULL::DOUBLE AS longitude,
    NULL::VARCHAR AS photo_link,
    beneficiaries,
    source_id,
    row_no,
    col_no,
    map_ord
FROM ($deliveries)
JOIN ($resolve_static_fields) USING (source_id, row_no)
JOIN ($parse_activity_dates) USING (source_id, row_no)
