SELECT security_id,
       CAST(date_trunc('month', date) AS DATE) AS month,
       max(date) AS month_end_date,
       arg_max_null(adj_close, date) AS eom_price
FROM daily_prices
GROUP BY 1, 2
