"""Defaults and constants shared by the batch and streaming jobs."""

# Minimum score for an answer to be accepted.
SCORE_THRESHOLD = 0.6
# Maximum attempts per request. Low scores and model errors share one counter.
MAX_SCORE_ATTEMPTS = 2
MAX_ERROR_ATTEMPTS = 3
# Seconds before a failed request is retried, unless the error specifies its own delay.
RETRY_DELAY_S = 60
# Seconds to wait for a response before a request times out.
RESPONSE_TIMEOUT_S = 60
# Maximum calls per day to the hosted model.
DAILY_QUOTA = 250

# Corpus preparation: subject classes, question length in code points, rows per class, seed.
CLASSES = tuple(range(1, 11))
MIN_LENGTH = 20
MAX_LENGTH = 2000
CLASS_CAP = 1000
SEED = 42

# Topic names shared with external producers and consumers.
REQUESTS_TOPIC = "preguntas-nuevas"
ANSWERS_TOPIC = "respuestas-exitosas"
QUOTA_ERRORS_TOPIC = "errores-cuota"
OVERLOAD_ERRORS_TOPIC = "errores-sobrecarga"
RESULTS_TOPIC = "resultados-validados"
ERROR_TOPICS = (QUOTA_ERRORS_TOPIC, OVERLOAD_ERRORS_TOPIC)
RESPONSE_TOPICS = (ANSWERS_TOPIC, *ERROR_TOPICS)
TOPICS = (REQUESTS_TOPIC, *RESPONSE_TOPICS, RESULTS_TOPIC)

# Model call outcomes, as they appear in messages and reports.
OK = "ok"
EMPTY_RESPONSE = "sin_respuesta"
QUOTA_EXCEEDED = "cuota"
OVERLOADED = "sobrecarga"
UNKNOWN_ERROR = "desconocido"

# Markers in messages and stored rows: a low score, an empty answer, a failure stored as an answer.
LOW_SCORE = "score_bajo"
EMPTY_ANSWERS = "respuestas_vacias"
FAILURE_PREFIX = "[ERROR:"

# Instructions prepended to the prompt on the streaming and direct paths.
STREAM_INSTRUCTION = "Responde la siguiente pregunta de forma clara y concisa:"
DIRECT_INSTRUCTION = (
    "Responde de forma breve, correcta y útil. Si hay ambigüedad, aclárala."
)
