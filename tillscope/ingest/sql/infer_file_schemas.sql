WITH cells AS (
    SELECT file_id, line_no, len(fields) AS width, generate_subscripts(fields, 1)::INTEGER AS position,
           unnest(fields) AS text
    FROM export_lines
    WHERE header <> ''
)
SELECT h.file_id, h.position, h.text AS column_name,
       CASE WHEN bool_and(lower(v.text) IN ('true', 'false')) THEN 'boolean'
            WHEN bool_and(v.text SIMILAR TO '-?[0-9]+') AND count(try_cast(v.text AS BIGINT)) = count(v.text)
                THEN 'bigint'
            WHEN bool_and(v.text SIMILAR TO '-?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?') THEN 'double'
            WHEN bool_and(v.text SIMILAR TO '[0-9]{4}-[0-9]{2}-[0-9]{2}' AND v.text >= '0001')
                 AND count(try_cast(v.text AS DATE)) = count(v.text) THEN 'date'
            ELSE 'string' END AS data_type
FROM cells h
LEFT JOIN cells v ON v.file_id = h.file_id AND v.position = h.position AND v.width = h.width AND v.line_no > 1
WHERE h.line_no = 1
GROUP BY ALL
