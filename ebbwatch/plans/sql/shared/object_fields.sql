-- The last value of each top-level field of objects(id, doc).
SELECT id, field, kind, text, {{number_in_text}} AS number
FROM (
    SELECT objects.id, entry.key AS field, entry.type AS kind, entry.value ->> '$' AS text
    FROM objects, json_each(doc) AS entry
    QUALIFY row_number() OVER (PARTITION BY objects.id, entry.key ORDER BY entry.id DESC) = 1)
