-- Each row's date, by the first format that fits.
WITH typed AS (
    SELECT source_id, row_no, date_text, regexp_replace(date_text, '$padding', '', 'g') AS text
    FROM ($resolve_static_fields)
)
SELECT
    source_id,
    row_no,
    date_text,
    CASE
        WHEN contains(text, '0000') THEN NULL
        WHEN regexp_full_match(text, '\d{4}-\d\d-\d\d( \d\d:\d\d:\d\d)?')
            THEN try_strptime(text, ['%Y-%m-%d %H:%M:%S', '%Y-%m-%d'])
        WHEN regexp_full_match(text, '\d\d?/\d\d?/\d{4}')
            THEN try_strptime(text, ['%m/%d/%Y', '%d/%m/%Y'])
        WHEN regexp_full_match(text, '\d\d?/\d\d?/\d\d')
            THEN try_strptime(text[:-3] || '20' || text[-2:], '%m/%d/%Y')
        WHEN regexp_full_match(text, '[A-Za-z]+ \d\d?, \d{4}')
            THEN try_strptime(text, ['%B %d, %Y', '%b %d, %Y'])
    END AS start_date,
    monthname(start_date) AS month_name
FROM typed
