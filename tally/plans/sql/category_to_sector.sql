-- Main sector of each place from its first mapped category, else 'Other'.
WITH pieces AS (
    SELECT business_id, unnest(generate_series(1, len(string_split(categories, ';')))) AS pos,
           string_split(categories, ';') AS parts
    FROM (SELECT DISTINCT business_id, categories FROM places)
), trimmed AS (
    SELECT business_id, pos,
           regexp_replace(parts[pos], '^[\x09-\x0D\x1C-\x1F\x85\p{Z}]+|[\x09-\x0D\x1C-\x1F\x85\p{Z}]+$', '', 'g') AS piece
    FROM pieces
), firsts AS (
    SELECT business_id, arg_min(cs.sector, pos) AS sector
    FROM trimmed JOIN category_sectors cs ON cs.category = trimmed.piece
    GROUP BY business_id
), mapped AS (
    SELECT b.business_id, coalesce(f.sector, 'Other') AS sector
    FROM (SELECT DISTINCT business_id FROM places) b LEFT JOIN firsts f USING (business_id)
)
SELECT business_id, sector FROM mapped
