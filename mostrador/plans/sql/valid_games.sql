-- The catalogue entries that the games collection admits.
SELECT * REPLACE (precio_base::DOUBLE AS precio_base)
FROM catalog_entries
WHERE titulo IS NOT NULL AND categoria IS NOT NULL AND precio_base IS NOT NULL
