WITH closed AS (
    SELECT line_id, trim(line, e' \t\r') || ',' AS text FROM stat_lines
), cut AS (
    SELECT *, regexp_extract_all(text, '("([^"]|"")*"([^,"][^,]*)?|[^,"][^,]*|),', 1) AS written
    FROM closed
), split AS (
    SELECT line_id,
           list_transform(
               written,
               lambda f: if(
                   starts_with(f, '"'),
                   replace(regexp_extract(f, '^"((?:[^"]|"")*)"', 1), '""', '"')
                       || regexp_replace(f, '^"([^"]|"")*"', ''),
                   f
               )
           ) AS fields
    FROM cut
    WHERE array_to_string(written, ',') || ',' = text AND len(written) = 6
), typed AS (
    SELECT *, {{integer_fields}} AS integers, {{decimal_fields}} AS decimals FROM split
)
SELECT line_id, TRY_CAST(integers[1] AS INTEGER) AS page_type, fields[2] AS page_id,
       decimals[3] AS mean_value, integers[4] AS n, integers[5] AS n_positive, decimals[6] AS sd
FROM typed
WHERE page_type IS NOT NULL
