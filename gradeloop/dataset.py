"""Readers for the job inputs in a dataset directory."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from gradeloop.models import Encoder, Model, RecordedModel, token_vector_encoder
from gradeloop.operators.results import storable, drop_failures
from gradeloop.scaling.joins import lookup_join
from gradeloop.scaling.ordering import add_row_numbers
from gradeloop.settings import RESULTS_TOPIC, TOPICS
from gradeloop.sources import tables
from gradeloop.sources.csv_files import read_question_files
from gradeloop.sources.database import ValidatedDatabase
from gradeloop.sources.keyed_table import KeyedTable
from gradeloop.sources.messages import decode, filter_by_topics, filter_valid_messages
from gradeloop.sources.topics import open_topics
from gradeloop.workspace import materialize

RESULT_FIELDS = ("reference_answer", "generated_answer", "score")


@dataclass(frozen=True)
class Dataset:
    """A directory containing any of the tables defined in `gradeloop.sources.tables`."""

    spark: SparkSession
    folder: str

    def read(self, table: tables.Table, *, spread: bool = False) -> DataFrame:
        return table.read(self.spark, self.folder, spread=spread)

    def recorded_model(self) -> Model:
        """Return a model that replays the dataset's recorded calls."""
        return RecordedModel(self.read(tables.MODEL_REPLIES))

    def stream_encoder(self) -> Encoder:
        return token_vector_encoder(self.read(tables.ENCODER_WEIGHTS), "stream_vector")

    def service_encoder(self) -> Encoder:
        return token_vector_encoder(self.read(tables.ENCODER_WEIGHTS), "service_vector")

    def question_file(self, csv_path: str | None = None) -> DataFrame:
        """Return the QA pairs to evaluate, from the dataset or the CSV files under `csv_path`.

        CSV records are assigned a `pair_id` ordered by file name, then record number.
        """
        if not csv_path:
            return self.read(tables.QA_PAIRS, spread=True)
        files = read_question_files(self.spark, csv_path)
        if invalid_file := files.set_aside.first():
            raise ValueError(
                f"{invalid_file.file_name} has no question column or no answer column"
            )
        file_names_df = files.pairs.select("file_name").distinct()
        ranked_df = file_names_df.selectExpr(
            "file_name", "row_number() OVER (ORDER BY file_name) AS file_no"
        )
        pairs_df = lookup_join(files.pairs, ranked_df, ["file_name"])
        numbered_df = add_row_numbers(pairs_df, ["file_no", "record_no"], "pair_id")
        return materialize(
            numbered_df.select("pair_id", "question", "reference_answer")
        )

    def asked(self) -> DataFrame:
        """Return the requests with a non-null question, including duplicates."""
        return self.read(tables.QUESTION_REQUESTS).filter("question IS NOT NULL")

    def evaluations(self, *, spread: bool = False) -> DataFrame:
        """Return the stored evaluations, excluding failed answers."""
        return drop_failures(self.read(tables.QA_RESULTS, spread=spread))

    def validated(self, store: str | None = None) -> DataFrame:
        """Return the validated results from the dataset, or from the live table at `store`.

        `store` is a JDBC URL or the output directory of a job that maintains the table.
        """
        if not store:
            return self.read(tables.VALIDATED_RESULTS)
        if store.startswith("jdbc:"):
            return ValidatedDatabase(self.spark, store).read()
        return self.live(tables.VALIDATED_RESULTS, store)

    def live(self, table: tables.Table, store: str) -> DataFrame:
        """Read the current state of a table keyed by question from a job's output directory."""
        keyed_table = KeyedTable(self.spark, store, table, ["question"])
        if not keyed_table.exists():
            raise FileNotFoundError(f"{store} holds no table {table.name}")
        return keyed_table.read()

    def log(self, topics_location: str | None = None) -> DataFrame:
        """Return the message log from the dataset or `topics_location` (Kafka or a directory)."""
        if topics_location:
            return open_topics(self.spark, topics_location).read(*TOPICS)
        return self.read(tables.TOPIC_MESSAGES)

    def messages(self) -> DataFrame:
        """Return the message log, partitioned across cores for parallel decoding."""
        return self.read(tables.TOPIC_MESSAGES, spread=True)

    def sound_messages(self, topics: Sequence[str], *fields: str) -> DataFrame:
        """Return the valid messages on `topics`, with `question`, `attempt` and `fields` parsed."""
        return filter_valid_messages(
            decode(filter_by_topics(self.messages(), *topics), *fields)
        ).drop("payload")

    def storable_results(self, topics_location: str | None = None) -> DataFrame:
        """Return the result messages valid for storage, from the dataset or `topics_location`."""
        messages_df = filter_by_topics(
            self.log(topics_location) if topics_location else self.messages(),
            RESULTS_TOPIC,
        )
        return storable(
            filter_valid_messages(decode(messages_df, *RESULT_FIELDS)).drop("payload")
        )
