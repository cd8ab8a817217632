SELECT security_id,
       max(fiscal_quarter) AS fiscal_quarter,
       arg_max_null(eps, fiscal_quarter) AS eps,
       arg_max_null(book_value_per_share, fiscal_quarter) AS book_value_per_share
FROM fundamentals
WHERE eps IS NOT NULL
GROUP BY 1
