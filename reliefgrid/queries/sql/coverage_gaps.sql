-- The municipalities left out of a month's response in their province.
WITH served AS (
    SELECT DISTINCT
        prov_code, sector_cluster, strftime(start_date, '%Y-%m') AS activity_month, mun_code
    FROM lake_records
    WHERE COLUMNS(['start_date', 'sector_cluster', 'prov_code', 'mun_code']) IS NOT NULL
),
gaps AS (
    SELECT prov_code, sector_cluster, activity_month, adm3_new AS mun_code
    FROM served
    JOIN admin_areas ON adm2_new = prov_code AND adm3_new IS NOT NULL
    EXCEPT
    SELECT * FROM served
)
SELECT
    *,
    (
        SELECT max(s.activity_month)
        FROM served s
        WHERE s.prov_code = g.prov_code AND s.sector_cluster = g.sector_cluster
            AND s.mun_code = g.mun_code AND s.activity_month < g.activity_month
    ) AS last_served_month
FROM gaps g
