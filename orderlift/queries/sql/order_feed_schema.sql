SELECT name AS field_name, json_type, count(*) AS n_lines, min(line_no) AS first_line_no
FROM {{feed_fields}}
GROUP BY ALL
