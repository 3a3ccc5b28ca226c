-- Each donor's work by province and sector.
WITH presence AS (
    SELECT
        nullif(upper(trim(regexp_replace(implementing_partner, '$space+', ' ', 'g'))), '')
            AS partner,
        prov_code,
        sector_cluster,
        count(*) AS records,
        count(DISTINCT mun_code) AS municipalities,
        min(start_date)::DATE AS first_date,
        max(start_date)::DATE AS last_date,
        sum(total_cost) AS total_cost
    FROM lake_records
    GROUP BY ALL
)
SELECT
    *,
    total_cost / nullif(sum(total_cost) OVER (PARTITION BY prov_code, sector_cluster), 0)
        AS cost_share
FROM presence
