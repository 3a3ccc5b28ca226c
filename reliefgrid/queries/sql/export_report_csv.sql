-- The report columns as they come back from CSV, which cannot tell empty text from null.
SELECT
    nullif(organisation, '') AS organisation,
    nullif(implementing_partner, '') AS implementing_partner,
    nullif(phase, '') AS phase,
    nullif(sector_cluster, '') AS sector_cluster,
    nullif(sub_sector, '') AS sub_sector,
    nullif(region_name, '') AS region_name,
    nullif(province, '') AS province,
    nullif(prov_code, '') AS prov_code,
    nullif(municipality_city, '') AS municipality_city,
    nullif(mun_code, '') AS mun_code,
    nullif(barangay, '') AS barangay,
    nullif(place_name, '') AS place_name,
    nullif(activity, '') AS activity,
    nullif(materials_service, '') AS materials_service,
    nullif(dsr_intervention_team, '') AS dsr_intervention_team,
    item_count,
    nullif(unit, '') AS unit,
    beneficiaries,
    nullif(primary_beneficiary, '') AS primary_beneficiary,
    nullif(dsr_unit, '') AS dsr_unit,
    nullif(activity_status, '') AS activity_status,
    start_date,
    end_date,
    nullif(report_source, '') AS report_source,
    nullif(signature, '') AS signature,
    nullif(weather_system, '') AS weather_system,
    nullif(remarks, '') AS remarks,
    date_modified,
    activity_costing,
    total_cost,
    nullif(month_name, '') AS month_name,
    nullif(validation_status, '') AS validation_status,
    individuals,
    nullif(source_filename, '') AS source_filename,
    source_row_number
FROM report_batches
