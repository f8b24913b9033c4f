SELECT event, user_id, event_time, price FROM dated_clicks
