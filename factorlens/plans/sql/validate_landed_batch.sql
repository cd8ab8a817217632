WITH cells AS (
    SELECT symbol, period_end, statement, line_item,
           CASE WHEN lower(CAST(value AS VARCHAR)) LIKE '%nan%' THEN NULL ELSE value END AS v
    FROM statements
    WHERE symbol IS NOT NULL AND period_end IS NOT NULL
),
pivoted AS (
    SELECT symbol, period_end,
           max(v) FILTER (WHERE statement = 'income' AND line_item = 'Total Revenue') AS revenue,
           max(v) FILTER (WHERE statement = 'income' AND line_item = 'Net Income') AS net_income,
           max(v) FILTER (WHERE statement = 'income' AND line_item = 'Basic EPS') AS eps,
           max(v) FILTER (WHERE statement = 'balance' AND line_item = 'Total Assets') AS total_assets,
           max(v) FILTER (WHERE statement = 'balance' AND line_item = 'Stockholders Equity') AS equity,
           max(v) FILTER (WHERE statement = 'balance' AND line_item = 'Ordinary Shares Number') AS shares,
           coalesce(bool_or(statement = 'income'), false) AS has_income,
           coalesce(bool_or(statement = 'balance'), false) AS has_balance
    FROM cells GROUP BY symbol, period_end
),
flags AS (
    SELECT symbol, bool_or(line_item = 'Ordinary Shares Number') AS has_share_item
    FROM statements
    WHERE symbol IS NOT NULL AND statement = 'balance'
      AND line_item IN ('Total Assets', 'Stockholders Equity', 'Ordinary Shares Number')
    GROUP BY symbol
),
kept AS (
    SELECT p.*, TRY_CAST(trunc(p.shares) AS BIGINT) AS shares_int
    FROM pivoted p LEFT JOIN flags f USING (symbol)
    WHERE p.has_income
      AND NOT (f.symbol IS NOT NULL AND NOT p.has_balance)
      AND NOT (coalesce(f.has_share_item, false) AND p.shares IS NULL)
),
statement_bad AS (
    SELECT DISTINCT symbol FROM kept
    WHERE abs(revenue) >= 9999999999999999.995 OR abs(net_income) >= 9999999999999999.995
       OR abs(total_assets) >= 9999999999999999.995 OR abs(equity) >= 9999999999999999.995
       OR abs(shares) >= 9.223372036854775807e18 OR abs(eps) >= 999999.99995
       OR abs(CASE WHEN equity <> 0 AND shares_int <> 0 THEN equity / shares_int END) >= 999999.99995
),
appearances AS (
    SELECT DISTINCT symbol, 'profiles' AS feed FROM profiles
    UNION SELECT DISTINCT symbol, 'price_bars' FROM price_bars
    UNION SELECT DISTINCT symbol, 'statements' FROM statements
    UNION SELECT DISTINCT symbol, 'earnings' FROM earnings
),
chosen_profiles AS (
    SELECT symbol,
           first(struct_pack(company_name := coalesce(nullif(long_name, ''), symbol),
                             sector_name := coalesce(nullif(sector, ''), 'Unknown'))
                 ORDER BY long_name NULLS FIRST, sector NULLS FIRST, market_cap NULLS FIRST) AS p
    FROM profiles WHERE symbol IS NOT NULL GROUP BY symbol
),
parsed_earnings AS (
    SELECT DISTINCT symbol, quarter, eps_estimate, eps_actual
    FROM earnings
    WHERE symbol IS NOT NULL AND regexp_full_match(quarter, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
      AND try_strptime(quarter, '%Y-%m-%d') IS NOT NULL
),
known AS (
    SELECT symbol FROM profiles WHERE symbol IS NOT NULL
    UNION SELECT ticker FROM securities
)
SELECT symbol, feed, 'length' AS rule FROM appearances WHERE length(symbol) > 10
UNION
SELECT symbol, 'profiles', 'length' FROM chosen_profiles
WHERE length(p.company_name) > 100 OR length(p.sector_name) > 50
UNION
SELECT symbol, 'price_bars', 'range' FROM price_bars
WHERE symbol IS NOT NULL AND ts IS NOT NULL
  AND ((abs(open) >= CAST(99999999.99995 AS DOUBLE) AND lower(CAST(open AS VARCHAR)) NOT LIKE '%nan%') OR (abs(high) >= CAST(99999999.99995 AS DOUBLE) AND lower(CAST(high AS VARCHAR)) NOT LIKE '%nan%') OR (abs(low) >= CAST(99999999.99995 AS DOUBLE) AND lower(CAST(low AS VARCHAR)) NOT LIKE '%nan%')
       OR (abs(close) >= CAST(99999999.99995 AS DOUBLE) AND lower(CAST(close AS VARCHAR)) NOT LIKE '%nan%') OR (abs(volume) >= CAST(9.223372036854775807e18 AS DOUBLE) AND lower(CAST(volume AS VARCHAR)) NOT LIKE '%nan%'))
UNION
SELECT symbol, 'statements', 'range' FROM statement_bad
UNION
SELECT symbol, 'earnings', 'range' FROM parsed_earnings
WHERE (abs(eps_estimate) >= CAST(999999.99995 AS DOUBLE) AND lower(CAST(eps_estimate AS VARCHAR)) NOT LIKE '%nan%') OR (abs(eps_actual) >= CAST(999999.99995 AS DOUBLE) AND lower(CAST(eps_actual AS VARCHAR)) NOT LIKE '%nan%')
UNION
SELECT symbol, feed, 'no_security' FROM appearances
WHERE symbol IS NOT NULL AND symbol NOT IN (SELECT symbol FROM known)
UNION
SELECT NULL, feed, 'no_symbol' FROM appearances WHERE symbol IS NULL
