SELECT symbol, ts, open, high, low, close, volume
FROM price_bars
WHERE symbol IN (SELECT ticker FROM securities WHERE sector_id = 2)
