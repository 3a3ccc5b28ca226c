-- The workbooks right inside each linked folder.
SELECT request_id, source_id, file_name, if(source_id IS NULL, 'no_files', 'found') AS status
FROM ($route_links) links
LEFT JOIN ($live_entries) entries ON parent_key = link_key AND is_workbook
WHERE link_type = 'folder'
