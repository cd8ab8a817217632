WITH steps AS (
    SELECT security_id, lag(date) OVER (PARTITION BY security_id ORDER BY date) AS gap_start, date AS gap_end
    FROM daily_prices
),
counted AS (
    SELECT security_id, gap_start, gap_end,
           (floor(datediff('day', DATE '1970-01-05', gap_end) / 7) * 5
              + least(datediff('day', DATE '1970-01-05', gap_end) % 7, 5))
           - (floor(datediff('day', DATE '1970-01-05', gap_start + 1) / 7) * 5
              + least(datediff('day', DATE '1970-01-05', gap_start + 1) % 7, 5)) AS missing
    FROM steps
    WHERE gap_start IS NOT NULL
)
SELECT s.ticker, c.gap_start, c.gap_end, CAST(c.missing AS INTEGER) AS missing_weekdays
FROM counted c JOIN securities s USING (security_id)
WHERE c.missing > 5
ORDER BY s.ticker, c.gap_start
