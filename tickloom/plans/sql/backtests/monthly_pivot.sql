SELECT config_id, year(trade_date)::INT AS trade_year,
       sum(if(m = 1, pnl_whole, 0))::BIGINT AS jan_pnl, sum(if(m = 2, pnl_whole, 0))::BIGINT AS feb_pnl,
       sum(if(m = 3, pnl_whole, 0))::BIGINT AS mar_pnl, sum(if(m = 4, pnl_whole, 0))::BIGINT AS apr_pnl,
       sum(if(m = 5, pnl_whole, 0))::BIGINT AS may_pnl, sum(if(m = 6, pnl_whole, 0))::BIGINT AS jun_pnl,
       sum(if(m = 7, pnl_whole, 0))::BIGINT AS jul_pnl, sum(if(m = 8, pnl_whole, 0))::BIGINT AS aug_pnl,
       sum(if(m = 9, pnl_whole, 0))::BIGINT AS sep_pnl, sum(if(m = 10, pnl_whole, 0))::BIGINT AS oct_pnl,
       sum(if(m = 11, pnl_whole, 0))::BIGINT AS nov_pnl, sum(if(m = 12, pnl_whole, 0))::BIGINT AS dec_pnl,
       sum(pnl_whole)::BIGINT AS total_pnl
FROM (SELECT *, month(trade_date) AS m FROM {{daily_pnl}})
GROUP BY ALL
