-- Each header cell and its role. A walk reads a header letter by letter, and either skips the
-- letter or takes its next place in the static name; the best walk is the longest subsequence.
WITH RECURSIVE named AS (
    SELECT source_id, col_no::INT AS col_no, if(cell <> '', cell, 'Unnamed: ' || col_no - 1) AS name
    FROM sheet_rows, unnest(cells) WITH ORDINALITY AS header(cell, col_no)
    WHERE sheet_name = 'Chapter Relief' AND row_no = 9
),
headers AS (
    SELECT
        source_id,
        col_no,
        trim(regexp_replace(
            concat_ws('.', name, nullif(row_number() OVER alike - 1, 0)), '$space+', ' ', 'g'))
            AS header
    FROM named
    WINDOW alike AS (PARTITION BY source_id, name ORDER BY col_no)
),
statics(static_name) AS (
    VALUES ('Date of Activity'), ('Location Notes/Place/Evacuation Center'), ('Barangay'),
        ('Municipality/City'), ('Province'), ('Chapter'), ('Relief Donor'), ('Additional Comments')
),
walks(header, static_name, a, b, taken) AS (
    SELECT header, static_name, lower(header), lower(static_name), 0 FROM headers, statics
    UNION
    SELECT header, static_name, a[2:], if(take, b[instr(b, a[1]) + 1:], b), taken + take::INT
    FROM walks, (VALUES (true), (false)) choices(take)
    WHERE a <> '' AND (NOT take OR contains(b, a[1]))
        AND 200 * (taken + least(length(a), length(b))) >= 89.5 * length(header || static_name)
),
scores AS (
    SELECT header, static_name, 200 * taken / length(header || static_name) AS score
    FROM walks
    WHERE score >= 89.5
    QUALIFY row_number() OVER (PARTITION BY header ORDER BY score DESC) = 1
)
SELECT
    source_id,
    col_no,
    header,
    static_name,
    CASE
        WHEN static_name IS NULL THEN 'activity'
        WHEN row_number() OVER rivals = 1 THEN 'static'
        ELSE 'dropped'
    END AS role
FROM headers
LEFT JOIN scores USING (header)
WINDOW rivals AS (PARTITION BY source_id, static_name ORDER BY score DESC, col_no)
