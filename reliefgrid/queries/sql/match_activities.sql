-- Each activity name's best mapping name. A pair of texts is split at its longest common
-- substring again and again; the characters that are left in the unsplittable pieces are unmatched.
WITH RECURSIVE names AS (SELECT DISTINCT raw_item_name FROM ($unpivot_activities)),
pairs AS (
    SELECT
        names.raw_item_name,
        map_ord,
        -- Unlike Spark's, this lower() doesn't know that a word ends in another form of sigma.
        lower(regexp_replace(names.raw_item_name, '(\pL)Σ(\PL|\z)', '\1ς\2', 'g')) AS a,
        regexp_replace(
            lower(regexp_replace(mapping.raw_item_name, '(\pL)Σ(\PL|\z)', '\1ς\2', 'g')),
            '$padding', '', 'g') AS b
    FROM names, activity_mapping mapping
    WHERE 20 * least(length(b), length(a) - length(translate(a, b, ''))) >= 9 * length(a || b)
),
pieces(raw_item_name, map_ord, a, b) AS (
    SELECT * FROM pairs
    UNION ALL
    SELECT raw_item_name, map_ord,
        unnest([left(a, i - 1), substr(a, i + size)]), unnest([left(b, j - 1), substr(b, j + size)])
    FROM (
        SELECT
            *,
            [
                len([n FOR n IN range(1, length(a) - s + 2) IF contains(b, substr(a, s, n))])
                FOR s IN range(1, length(a) + 1)
            ] AS sizes,
            list_max(sizes) AS size,
            list_position(sizes, size) AS i,
            instr(b, substr(a, i, size)) AS j
        FROM pieces
        WHERE translate(a, b, '') <> a
    )
),
scores AS (
    SELECT
        raw_item_name,
        map_ord,
        max(length(a || b)) AS characters,
        sum(length(a || b)) FILTER (translate(a, b, '') = a) AS unmatched,
        if(characters = 0, 1, (characters - unmatched) / characters) AS score
    FROM pieces
    GROUP BY raw_item_name, map_ord
    HAVING score >= 0.9
    QUALIFY row_number() OVER (PARTITION BY raw_item_name ORDER BY score DESC, map_ord) = 1
)
SELECT names.raw_item_name, mapping.raw_item_name AS matched_name, map_ord, score
FROM names
LEFT JOIN scores USING (raw_item_name)
LEFT JOIN activity_mapping mapping USING (map_ord)
