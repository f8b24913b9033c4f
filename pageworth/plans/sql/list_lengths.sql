WITH split AS (
    SELECT string_split(trim(line, e' \t\r'), e'\t') AS fields,
           array_to_string(fields[2:], e'\t') AS list_text
    FROM list_lines
)
SELECT fields[1] AS id, CAST(len({{number_list}}) AS INTEGER) AS length, 'demo' AS tag
FROM split
WHERE len(fields) >= 2
