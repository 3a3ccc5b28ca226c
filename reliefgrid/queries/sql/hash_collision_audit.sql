-- The hashes that cover more than one pair of site and donor.
SELECT
    record_hash,
    count(DISTINCT (place_name, implementing_partner)) AS variants,
    count(*) AS records,
    count(DISTINCT source_filename) AS files,
    sum(total_cost) AS total_cost
FROM lake_records
GROUP BY record_hash
HAVING variants > 1
