SELECT DISTINCT
    response_id, timezone('Europe/Moscow', timezone('UTC', fetched_at)) AS moscow_time,
    (epoch_us(moscow_time) - epoch_us(created_at)) / 1e6 AS lag_s
FROM search_responses
