-- Expression: the list of texts "fields" as integers.
list_transform(fields, lambda f: if(regexp_full_match(f, '-?[0-9]+'), TRY_CAST(f AS BIGINT), NULL))
