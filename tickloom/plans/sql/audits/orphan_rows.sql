SELECT * FROM (
    SELECT 'strategy_params' AS child_table, 'strategy_id' AS child_column, c.id AS child_id,
           strategy_id AS missing_value
    FROM strategy_params c ANTI JOIN strategies p ON p.id = strategy_id
    UNION SELECT 'subscribers', 'strategy_id', c.id, strategy_id
    FROM subscribers c ANTI JOIN strategies p ON p.id = strategy_id
    UNION SELECT 'positions', 'strategy_id', c.id,
    strategy_id FROM positions c ANTI JOIN strategies p ON p.id = strategy_id
    UNION SELECT 'order_events', 'subscriber_id', c.id, subscriber_id
    FROM order_events c ANTI JOIN subscribers p ON p.id = subscriber_id
    UNION SELECT 'positions', 'order_id', c.id, c.order_id FROM positions c ANTI JOIN order_events p USING (order_id)
)
WHERE missing_value IS NOT NULL
