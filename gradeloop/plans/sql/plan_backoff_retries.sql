WITH @messages
SELECT seq, question, reference_answer, attempt + 1 AS next_attempt,
    delay * pow(2, attempt - 1) AS wait_s,
    sent_at + to_microseconds(round(wait_s * 1e6)::BIGINT) AS due_at
FROM messages
WHERE sound AND kind = 'error' AND attempt < 3 AND delay >= 0
