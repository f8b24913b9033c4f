WITH split AS (
    SELECT string_split(trim(line, e' \t\r'), e'\t') AS fields FROM sample_lines
), typed AS (
    SELECT fields, {{integer_fields}} AS integers, {{decimal_fields}} AS decimals,
           array_to_string(fields[6:], e'\t') AS list_text
    FROM split
    WHERE len(fields) >= 6
)
SELECT TRY_CAST(integers[1] AS INTEGER) AS page_type, fields[2] AS page_id,
       decimals[3] AS mean_value, integers[4] AS n, decimals[5] AS sd, {{number_list}} AS samples
FROM typed
