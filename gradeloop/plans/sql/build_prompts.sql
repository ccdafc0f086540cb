WITH cues AS (
    SELECT pair_id, E'\n\nPregunta: ' || pregunta || E'\n\nRespuesta:' AS cue FROM qa_pairs
)
SELECT pair_id,
    'Responde la siguiente pregunta de forma clara y concisa:' || cue AS stream_prompt,
    'Responde de forma breve, correcta y útil. Si hay ambigüedad, aclárala.' || cue AS direct_prompt
FROM cues
