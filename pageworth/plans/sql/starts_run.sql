-- Expression: whether a view shows another page than its user's view before.
(page_type, page_id) IS DISTINCT FROM lag((page_type, page_id)) OVER (
    PARTITION BY user_id ORDER BY event_time, page_type, page_id, request
)
