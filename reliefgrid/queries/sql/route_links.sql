-- Each submitted link's type and key.
SELECT
    request_id,
    CASE
        WHEN contains(url, 'drive.example.com/drive/folders/') THEN 'folder'
        WHEN contains(url, 'docs.example.com/spreadsheets/d/') THEN 'sheet'
        ELSE 'invalid'
    END AS link_type,
    CASE link_type
        WHEN 'folder' THEN coalesce(
            nullif(regexp_extract(url, '/folders/([\w-]+)', 1), ''),
            nullif(regexp_extract(url, 'id=([\w-]+)', 1), ''),
            url)
        WHEN 'sheet' THEN nullif(regexp_extract(url, '/spreadsheets/d/([\w-]+)', 1), '')
    END AS link_key
FROM run_requests
