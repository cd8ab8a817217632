SELECT security_id,
       CAST(date_trunc('month', date) AS DATE) AS month,
       arg_min_null(adj_close, date) AS first_price,
       arg_max_null(adj_close, date) AS last_price,
       CAST(arg_max_null(adj_close, date) AS DOUBLE) / NULLIF(CAST(arg_min_null(adj_close, date) AS DOUBLE), 0) - 1
           AS monthly_return
FROM daily_prices
GROUP BY 1, 2
