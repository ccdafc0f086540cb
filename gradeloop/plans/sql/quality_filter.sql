SELECT id, texto_pregunta AS question,
    CASE WHEN NOT isnan(puntuacion_similitud) THEN puntuacion_similitud ELSE 0 END AS score,
    CASE WHEN score >= 0.6 THEN 'high' ELSE 'low' END AS branch
FROM stored_questions
