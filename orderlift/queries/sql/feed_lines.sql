-- Each line with its JSON type, or null. DuckDB alone would let NaN and trailing commas pass.
SELECT *,
       CASE WHEN json_valid(line_text) AND NOT regexp_matches(
                regexp_replace(line_text, '"(?:[^"\\]|\\.)*"', '""', 'g'), '(?i)nan|inf|,\s*[\]}]')
            THEN json_type(line_text) END AS kind
FROM order_feed
