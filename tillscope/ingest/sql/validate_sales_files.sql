SELECT f.file_id,
       CASE WHEN coalesce(any_value(f.content), '') IN ('', chr(65279)) THEN 'empty'
            WHEN any_value(h.line) <> 'id,date,store_nbr,family,sales,onpromotion' THEN 'bad_header'
            WHEN bool_or(NOT c.good) THEN 'bad_lines'
            ELSE 'ok' END AS status,
       count(*) FILTER (c.good) AS n_good,
       count(*) FILTER (NOT c.good) AS n_bad,
       min(c.line_no) FILTER (NOT c.good) AS first_bad_line
FROM sales_files f
LEFT JOIN export_lines h ON h.file_id = f.file_id AND h.line_no = 1
LEFT JOIN checked_sales_lines c ON c.file_id = f.file_id
GROUP BY f.file_id
