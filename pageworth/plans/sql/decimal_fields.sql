-- Expression: the list of texts "fields" as decimal numbers.
list_transform(
    fields,
    lambda f: if(
        regexp_full_match(f, '-?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][-+]?[0-9]+)?'),
        TRY_CAST(f AS DOUBLE),
        NULL
    )
)
