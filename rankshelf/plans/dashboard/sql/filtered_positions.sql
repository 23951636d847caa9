SELECT * FROM positions
WHERE created_at >= TIMESTAMP '2025-02-24' AND created_at < TIMESTAMP '2025-03-10'
    AND city IN ('Альтоград', 'Нижний Тавель')
