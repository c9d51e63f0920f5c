-- The reviews with their day as a date, null if it is unreadable.
SELECT * REPLACE (
    CASE WHEN regexp_full_match(fecha, '\d{4}-\d\d-\d\d') AND fecha >= '0001' THEN try_cast(fecha AS DATE) END AS fecha
)
FROM resenas
