-- Each sector's monthly totals, with the month before and the sum so far.
WITH months AS (
    SELECT
        sector_cluster,
        date_trunc('month', start_date) AS first_day,
        count(*) AS records,
        coalesce(sum(individuals), 0) AS individuals,
        sum(total_cost) AS total_cost
    FROM lake_records
    WHERE start_date IS NOT NULL
    GROUP BY ALL
)
SELECT
    sector_cluster,
    strftime(first_day, '%Y-%m') AS activity_month,
    records,
    individuals,
    total_cost,
    if(lag(first_day) OVER history + INTERVAL 1 MONTH = first_day, lag(total_cost) OVER history, 0)
        AS previous_cost,
    sum(total_cost) OVER history AS cumulative_cost
FROM months
WINDOW history AS (PARTITION BY sector_cluster ORDER BY first_day)
