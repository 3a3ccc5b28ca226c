-- Each row below a header, with the cells of its static columns.
WITH tabs AS (SELECT * FROM sheet_rows WHERE sheet_name = 'Chapter Relief'),
fields AS (
    SELECT source_id, row_no, file_name, static_name, cells[col_no] AS typed,
        if(typed IN ('', 'NA', 'N/A', 'n/a', '#N/A', 'None', 'NULL', 'null', 'NaN', 'nan'),
            NULL, typed) AS text
    FROM tabs
    LEFT JOIN (SELECT * FROM ($classify_columns) WHERE role = 'static') USING (source_id)
    WHERE row_no > 9 AND source_id IN (SELECT source_id FROM tabs WHERE row_no = 9)
)
SELECT
    source_id,
    row_no,
    coalesce(max(file_name), 'Unknown') AS file_name,
    max(text) FILTER (static_name = 'Date of Activity') AS date_text,
    max(text) FILTER (static_name = 'Location Notes/Place/Evacuation Center') AS place_name,
    max(text) FILTER (static_name = 'Barangay') AS barangay,
    max(text) FILTER (static_name = 'Municipality/City') AS municipality,
    max(text) FILTER (static_name = 'Province') AS province,
    max(text) FILTER (static_name = 'Chapter') AS chapter,
    max(text) FILTER (static_name = 'Relief Donor') AS donor,
    max(text) FILTER (static_name = 'Additional Comments') AS comments
FROM fields
GROUP BY source_id, row_no
