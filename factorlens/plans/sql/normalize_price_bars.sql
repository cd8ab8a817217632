SELECT symbol,
       CAST(ts AS DATE) AS date,
       CAST(round(TRY_CAST(CAST(open AS VARCHAR) AS DECIMAL(38, 20)), 4) AS DECIMAL(12, 4)) AS open,
       CAST(round(TRY_CAST(CAST(high AS VARCHAR) AS DECIMAL(38, 20)), 4) AS DECIMAL(12, 4)) AS high,
       CAST(round(TRY_CAST(CAST(low AS VARCHAR) AS DECIMAL(38, 20)), 4) AS DECIMAL(12, 4)) AS low,
       CAST(round(TRY_CAST(CAST(close AS VARCHAR) AS DECIMAL(38, 20)), 4) AS DECIMAL(12, 4)) AS close,
       TRY_CAST(trunc(volume) AS BIGINT) AS volume,
       CAST(round(TRY_CAST(CAST(close AS VARCHAR) AS DECIMAL(38, 20)), 4) AS DECIMAL(12, 4)) AS adj_close
FROM price_bars
WHERE symbol IS NOT NULL AND ts IS NOT NULL
