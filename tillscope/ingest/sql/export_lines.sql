-- Every line of every export with its unquoted fields, which are null if the line's quoting is broken.
WITH files AS (
    SELECT file_id, regexp_split_to_array(regexp_replace(content, '^\x{FEFF}', ''), '\r?\n') AS lines FROM sales_files
),
numbered AS (
    SELECT file_id, lines[1] AS header, generate_subscripts(lines, 1)::INTEGER AS line_no, unnest(lines) AS line
    FROM files
)
SELECT *,
       CASE WHEN regexp_full_match(line || ',', '(("([^"]|"")*"|[^,"]*),)+') THEN
           [nullif(if(f LIKE '"%', replace(f[2:-2], '""', '"'), f), '')
            FOR f IN regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^,"]*),', 1)]
       END AS fields
FROM numbered
