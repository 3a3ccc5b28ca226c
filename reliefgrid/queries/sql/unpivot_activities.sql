-- The activity cells that hold a number above 0.
WITH typed AS (
    SELECT source_id, row_no, col_no, file_name, header,
        regexp_extract(
            if(header IN ('COST', 'Quantity', 'People_Per_Beneficiary'),
                replace(cells[col_no], ',', ''), cells[col_no]),
            '$number', 1) AS digits
    FROM sheet_rows
    JOIN ($classify_columns) USING (source_id)
    WHERE sheet_name = 'Chapter Relief' AND row_no > 9 AND role = 'activity'
)
SELECT
    source_id,
    row_no,
    col_no,
    coalesce(file_name, 'Unknown') AS file_name,
    header AS raw_item_name,
    try_cast(digits AS DOUBLE) AS item_count
FROM typed
WHERE item_count > 0 AND isfinite(item_count)
