WITH bars AS (
    SELECT DISTINCT symbol, CAST(ts AS DATE) AS date,
           CAST(round(TRY_CAST(CAST(close AS VARCHAR) AS DECIMAL(38, 20)), 4)
                AS DECIMAL(12, 4)) AS batch_close
    FROM price_bars
    WHERE symbol IS NOT NULL AND ts IS NOT NULL
)
SELECT s.ticker, b.date, b.batch_close, p.close AS stored_close,
       CAST(b.batch_close AS DOUBLE) / NULLIF(CAST(p.close AS DOUBLE), 0) AS ratio
FROM bars b
JOIN securities s ON s.ticker = b.symbol
JOIN daily_prices p ON p.security_id = s.security_id AND p.date = b.date
WHERE b.batch_close IS DISTINCT FROM p.close
