-- Totals for the country and each region, province and municipality.
SELECT
    CASE grouping(region_name, prov_code, mun_code)
        WHEN 7 THEN 'country' WHEN 3 THEN 'region' WHEN 1 THEN 'province' ELSE 'municipality'
    END AS area_level,
    region_name,
    prov_code,
    mun_code,
    count(*) AS records,
    coalesce(sum(beneficiaries), 0) AS beneficiaries,
    coalesce(sum(individuals), 0) AS individuals,
    sum(total_cost) AS total_cost,
    count(DISTINCT sector_cluster) AS sectors
FROM lake_records
GROUP BY ROLLUP (region_name, prov_code, mun_code)
HAVING count(*) > 0
