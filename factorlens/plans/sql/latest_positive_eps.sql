SELECT security_id, max(fiscal_quarter) AS fiscal_quarter, arg_max(eps, fiscal_quarter) AS eps
FROM fundamentals
WHERE eps > 0
GROUP BY 1
