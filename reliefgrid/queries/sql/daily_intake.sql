-- The submitted rows of each day and province.
SELECT
    submitted_at::DATE AS intake_day,
    prov_code,
    count(*) AS records,
    count(*) FILTER (validation_status <> 'For Validation') AS flagged,
    coalesce(sum(individuals), 0) AS individuals,
    sum(total_cost) AS total_cost
FROM report_batches
GROUP BY ALL
