-- The distinct provinces and municipalities, each with the codes of its first row.
WITH areas AS (SELECT gaz_ord, nullif(COLUMNS('adm.*'), '') FROM admin_areas),
named AS (
    SELECT 'province' AS area_level, NULL::VARCHAR AS parent_code, adm2_clean AS clean_name,
        adm2_new AS code, adm1_en, gaz_ord
    FROM areas
    UNION ALL
    SELECT 'municipality', adm2_new, adm3_clean, adm3_new, adm1_en, gaz_ord
    FROM areas
    WHERE adm2_new IS NOT NULL
)
SELECT
    area_level,
    parent_code,
    clean_name,
    first(code ORDER BY gaz_ord) AS area_code,
    first(adm1_en ORDER BY gaz_ord) AS region_name,
    min(gaz_ord) AS gaz_ord,
    count(DISTINCT code) AS codes
FROM named
WHERE clean_name IS NOT NULL
GROUP BY ALL
