WITH @messages
SELECT count(*) OVER so_far AS processed, seq, count(*) FILTER (storable) OVER so_far AS saved,
    processed - saved AS failed
FROM messages
WHERE kind = 'result'
WINDOW so_far AS (ORDER BY seq)
QUALIFY processed % 10 = 0
