-- The people and cost of each delivery.
SELECT
    source_id, row_no, col_no, map_ord, item_count,
    is_cash, beneficiaries, individuals, activity_costing, total_cost
FROM ($deliveries)
