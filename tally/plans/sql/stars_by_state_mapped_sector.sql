-- Star histogram per state and sector derived from categories.
WITH complete AS (
    SELECT * FROM place_reviews
    WHERE review_id IS NOT NULL AND user_id IS NOT NULL AND business_id IS NOT NULL AND stars IS NOT NULL
      AND date IS NOT NULL AND text IS NOT NULL AND useful IS NOT NULL AND funny IS NOT NULL AND cool IS NOT NULL
), master AS (
    SELECT c.*, p.business_id AS bus_business_id, p.name, p.neighborhood, p.city, p.state, p.postal_code,
           p.stars AS business_stars, p.review_count, p.is_open, p.sector
    FROM complete c JOIN places p ON c.business_id = p.business_id
), pieces AS (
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
SELECT master.state, mapped.sector AS mapped_sector, master.stars, CAST(count(*) AS BIGINT) AS n
FROM master JOIN mapped ON master.bus_business_id = mapped.business_id
GROUP BY 1, 2, 3
