"""Parquet table definitions for a dataset folder, and the library's aliases for their columns."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from gradeloop.functions.sql import column_names
from gradeloop.paths import SharedPath
from gradeloop.scaling import partitions

# Maps stored column names to the names the library uses. Other columns keep their names.
COLUMN_ALIASES = {
    "clase": "class_id",
    "titulo": "title",
    "contenido": "body",
    "mejor_respuesta": "best_answer",
    "pregunta": "question",
    "texto_pregunta": "question",
    "respuesta": "reference_answer",
    "respuesta_original": "reference_answer",
    "respuesta_llm": "generated_answer",
    "intento": "attempt",
    "intentos_realizados": "attempt",
    "error_mensaje": "error_message",
    "puntuacion_similitud": "score",
    "nivel": "level",
    "contador_accesos": "access_count",
    "creado_en": "created_at",
    "fecha_creacion": "created_at",
    "fecha_actualizacion": "updated_at",
}


@dataclass(frozen=True)
class Table:
    """A table's name and its stored schema as Spark DDL. The first column is the sort key.

    `task_rows` is the number of rows that justifies a separate Spark task.
    """

    name: str
    schema: str
    task_rows: int = 2000

    @property
    def stored_columns(self) -> list[str]:
        return column_names(self.schema)

    @property
    def columns(self) -> list[str]:
        return [COLUMN_ALIASES.get(column, column) for column in self.stored_columns]

    def path(self, folder: str) -> str:
        return f"{folder.rstrip('/')}/{self.name}.parquet"

    def from_stored(self, rows: DataFrame, *extra_exprs: str) -> DataFrame:
        """Select the stored columns under their library names, plus any `extra_exprs`."""
        return rows.selectExpr(
            *map("{} AS {}".format, self.stored_columns, self.columns), *extra_exprs
        )

    def to_stored(self, rows: DataFrame, *extra_exprs: str) -> DataFrame:
        """Select the table's columns under their stored names, plus any `extra_exprs`."""
        return rows.selectExpr(
            *map("{} AS {}".format, self.columns, self.stored_columns), *extra_exprs
        )

    def read(
        self, spark: SparkSession, folder: str, *, spread: bool = False
    ) -> DataFrame:
        """Read the table from a dataset folder, as a single Parquet file or a directory of files.

        Set `spread` to rebalance before expensive per-row work; see `partitions.rebalance_scan`.
        """
        rows = self.from_stored(
            spark.read.schema(self.schema).parquet(self.path(folder))
        )
        return partitions.rebalance_scan(rows, self.task_rows) if spread else rows

    def stream(
        self, spark: SparkSession, folder: str, files_per_batch: int | None = None
    ) -> DataFrame:
        """Read the table as a stream that picks up new files as they arrive.

        Each micro-batch reads all unprocessed files, or at most `files_per_batch`, oldest first.
        """
        if not SharedPath(spark, self.path(folder)).exists():
            raise FileNotFoundError(self.path(folder))
        reader = spark.readStream.schema(self.schema)
        if files_per_batch:
            reader = reader.option("maxFilesPerTrigger", files_per_batch)
        # The file source accepts a single file only if its path is a glob.
        return self.from_stored(
            reader.parquet(f"{folder.rstrip('/')}/{{{self.name}.parquet}}")
        )


CORPUS_FILES = Table(
    "corpus_files", "file_name string, layout string, csv_text string", task_rows=20
)
CORPUS_ROWS = Table(
    "corpus_rows",
    "row_id bigint, clase int, titulo string, contenido string, mejor_respuesta string",
)
QA_PAIRS = Table("qa_pairs", "pair_id bigint, pregunta string, respuesta string")
QUESTION_REQUESTS = Table(
    "question_requests",
    "request_id bigint, requested_at timestamp, pregunta string, respuesta_original string,"
    " broker_down boolean",
)
MODEL_REPLIES = Table(
    "llm_replies",
    "reply_id bigint, pregunta string, intento int, http_status int, respuesta_llm string,"
    " error_mensaje string",
)
TOPIC_MESSAGES = Table(
    "topic_messages",
    "seq bigint, topic string, partition_no int, offset_no bigint, sent_at timestamp,"
    " payload string",
)
VALIDATED_RESULTS = Table(
    "validated_results",
    "id bigint, pregunta string, respuesta_original string, respuesta_llm string, score double,"
    " intentos_realizados int, fecha_creacion timestamp",
)
QA_RESULTS = Table(
    "qa_results",
    "id bigint, pregunta string, respuesta_original string, respuesta_llm string,"
    " puntuacion_similitud double, nivel string, creado_en timestamp",
)
STORED_QUESTIONS = Table(
    "stored_questions",
    "id bigint, texto_pregunta string, respuesta_original string, respuesta_llm string,"
    " puntuacion_similitud double, contador_accesos bigint, fecha_creacion timestamp,"
    " fecha_actualizacion timestamp",
)
CACHE_CALLS = Table(
    "cache_calls",
    "call_id bigint, endpoint string, texto_pregunta string, respuesta_llm string,"
    " puntuacion_similitud double",
)
ANSWER_CACHE = Table(
    "answer_cache",
    "question_hash string, generated_answer string, score double, access_count bigint",
)
VECTOR_PAIRS = Table(
    "vector_pairs",
    "vector_id bigint, reference_vector array<float>, answer_vector array<float>",
)
ENCODER_WEIGHTS = Table(
    "encoder_weights",
    "token string, stream_vector array<float>, service_vector array<float>",
)
