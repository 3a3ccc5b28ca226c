-- The days from delivery to upload in each province.
SELECT
    prov_code,
    count(*) AS records,
    count(*) FILTER (delay IS NULL) AS undated,
    count(*) FILTER (delay < 0) AS future_dated,
    quantile_disc(delay, 0.5) FILTER (delay >= 0) AS median_days,
    quantile_disc(delay, 0.9) FILTER (delay >= 0) AS p90_days,
    max(delay) FILTER (delay >= 0) AS max_days
FROM (SELECT prov_code, (upload_timestamp::DATE - start_date::DATE)::INT AS delay FROM lake_records)
GROUP BY prov_code
