-- What lies below each folder, found by walking every path that repeats no entry.
WITH RECURSIVE entries AS ($live_entries),
walks AS (
    SELECT source_id AS top_id, source_id, drive_key, is_folder, is_workbook, [source_id] AS path
    FROM entries
    WHERE is_folder
    UNION ALL
    SELECT w.top_id, e.source_id, e.drive_key, e.is_folder, e.is_workbook, w.path || [e.source_id]
    FROM walks w
    JOIN entries e ON e.parent_key = w.drive_key
    WHERE w.is_folder AND NOT list_contains(w.path, e.source_id)
),
reached AS (
    SELECT top_id, source_id, is_folder, is_workbook, min(len(path)) - 1 AS steps
    FROM walks
    GROUP BY ALL
)
SELECT
    top_id AS source_id,
    count(*) FILTER (is_workbook AND steps = 1) AS direct_workbooks,
    count(*) FILTER (is_workbook AND steps > 1) AS nested_workbooks,
    count(*) FILTER (is_folder AND steps > 0) AS subfolders,
    max(steps)::INT AS levels
FROM reached
GROUP BY top_id
