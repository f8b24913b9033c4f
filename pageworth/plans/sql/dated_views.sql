SELECT user_id, event_time, request, page_type, page_id, day, hour
FROM requests_with_pages
WHERE day BETWEEN DATE '2016-10-31' AND DATE '2016-12-02'
  AND status = '200' AND user_id <> '' AND event_time IS NOT NULL AND page_type IS NOT NULL
