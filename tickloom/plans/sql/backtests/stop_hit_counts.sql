SELECT config_id, hits, count(*) AS days FROM {{daily_pnl}} GROUP BY ALL
