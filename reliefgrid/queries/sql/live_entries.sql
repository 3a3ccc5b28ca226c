-- The drive's untrashed entries, with their kind.
SELECT
    *,
    mime_type = 'inode/directory' AS is_folder,
    mime_type IN (
        'application/vnd.openxmlformats-officedocument.spreadsheetml.sheet',
        'application/vnd.ms-excel') AS is_workbook
FROM drive_files
WHERE NOT trashed
