-- Piece: the count `n` as a card figure in thousands, with halves rounded up.
CASE
    WHEN n < 1000 THEN n::VARCHAR
    WHEN n < 10000 THEN printf('%d.%02dK', (n + 5) // 1000, (n + 5) // 10 % 100)
    WHEN n < 100000 THEN printf('%d.%dK', (n + 50) // 1000, (n + 50) // 100 % 10)
    ELSE printf('%dK', (n + 500) // 1000)
END
