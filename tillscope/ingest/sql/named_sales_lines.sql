-- The non-empty lines below a header that names each of the six columns once, and whether they are good records.
WITH headers AS (
    SELECT file_id, fields AS names, ['id', 'date', 'store_nbr', 'family', 'sales', 'onpromotion'] AS wanted
    FROM export_lines WHERE line_no = 1
),
picked AS (
    SELECT file_id, line_no, header, len(fields) = len(names) AS complete,
           [fields[list_position(names, name)] FOR name IN wanted] AS texts
    FROM export_lines JOIN headers USING (file_id)
    WHERE line_no > 1 AND line <> ''
      AND list_sort([name FOR name IN names IF list_contains(wanted, name)]) = list_sort(wanted)
)
SELECT file_id, line_no, header,
       try_cast(texts[1] AS BIGINT) AS id,
       try_cast(texts[2] AS DATE) AS date,
       try_cast(texts[3] AS BIGINT) AS store_nbr,
       texts[4] AS family,
       try_cast(texts[5] AS DOUBLE) AS sales,
       try_cast(texts[6] AS BIGINT) AS onpromotion,
       coalesce(complete
                AND id IS NOT NULL AND texts[1] SIMILAR TO '-?[0-9]+'
                AND date >= DATE '0001-01-01' AND texts[2] SIMILAR TO '[0-9]{4}-[0-9]{2}-[0-9]{2}'
                AND store_nbr IS NOT NULL AND texts[3] SIMILAR TO '-?[0-9]+'
                AND (texts[5] IS NULL OR texts[5] SIMILAR TO '-?[0-9]+(\.[0-9]+)?')
                AND (texts[6] IS NULL OR onpromotion IS NOT NULL AND texts[6] SIMILAR TO '-?[0-9]+'),
                false) AS good
FROM picked
