SELECT security_id, max(date) AS latest_date, arg_max_null(adj_close, date) AS current_price
FROM daily_prices
GROUP BY 1
