-- Expression: the column list_text as numbers, if it is a JSON array that holds nothing else.
CASE
    WHEN regexp_full_match(list_text, '\s*\[[-+.,0-9eE\s]*\]\s*')
     AND NOT regexp_matches(list_text, ',\s*\]') AND json_valid(list_text)
    THEN CAST(json(list_text) AS DOUBLE[])
END
