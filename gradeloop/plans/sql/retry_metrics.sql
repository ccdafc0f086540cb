WITH @messages
SELECT count(*) AS processed,
    count(*) FILTER (sound AND attempt < 3 AND delay >= 0) AS retried,
    count(*) FILTER (sound AND attempt >= 3) AS discarded,
    processed - retried - discarded AS failed
FROM messages
WHERE kind = 'error'
