-- Each fact with each of its mapping rows, and all that follows from the two.
SELECT
    facts.*,
    mapping.* EXCLUDE (raw_item_name),
    coalesce(regexp_full_match(upper(unit), '$space*(PESOS|PHP|CASH|PESO)$space*'), false)
        AS is_cash,
    regexp_full_match(coalesce(sector, ''), '$space*') AS no_sector,
    no_sector OR list_contains(
        [upper(regexp_replace(text, '$padding', '', 'g')) FOR text IN [sector, activity]],
        'NEEDS MAPPING') AS unmapped,
    if(is_cash, NULL, item_count)
        / nullif(try_cast(regexp_extract(quantity, '$number', 1) AS DOUBLE), 0) AS beneficiaries,
    beneficiaries
        * nullif(try_cast(regexp_extract(people_per_beneficiary, '$number', 1) AS DOUBLE), 0)
        AS individuals,
    coalesce(try_cast(regexp_extract(unit_cost, '$number', 1) AS DOUBLE), 0) AS activity_costing,
    item_count * activity_costing AS total_cost
FROM ($unpivot_activities) facts
JOIN ($match_activities) matches USING (raw_item_name)
LEFT JOIN activity_mapping mapping ON mapping.raw_item_name = matches.matched_name
