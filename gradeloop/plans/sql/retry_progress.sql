WITH @messages
SELECT count(*) OVER so_far AS processed, seq,
    count(*) FILTER (sound AND attempt < 3 AND delay >= 0) OVER so_far AS retried,
    count(*) FILTER (sound AND attempt >= 3) OVER so_far AS discarded,
    processed - retried - discarded AS failed
FROM messages
WHERE kind = 'error'
WINDOW so_far AS (ORDER BY seq)
QUALIFY processed % 10 = 0
