SELECT symbol, ts, open, high, low, close, volume
FROM price_bars
WHERE CAST(ts AS DATE) >= DATE '2026-12-31' - INTERVAL 24 MONTH
