"""JDBC access to the validated results and history tables in a SQL database.

Spark tasks load each batch into a staging table in parallel. The database then applies the batch
in a single transaction, so the write is atomic.
"""

import os
from abc import ABC, abstractmethod
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from urllib.parse import urlparse

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, SparkSession

from gradeloop.functions.scores import quality_level
from gradeloop.functions.sql import with_columns
from gradeloop.functions.times import MIN_EPOCH_SECONDS, MAX_EPOCH_SECONDS
from gradeloop.sources.tables import QA_RESULTS, VALIDATED_RESULTS, Table
from gradeloop.workspace import is_local_mode

VALIDATED_TABLE = "resultados_validados"
HISTORY_TABLE = "qa_resultados"

_UPSERT_UPDATE_COLUMNS = (
    "respuesta_llm",
    "score",
    "intentos_realizados",
    "fecha_creacion",
)
# SQL types for columns that do not use the dialect's long text type.
_COLUMN_TYPES = {
    "score": "DOUBLE PRECISION",
    "puntuacion_similitud": "DOUBLE PRECISION",
    "intentos_realizados": "INTEGER",
    "fecha_creacion": "TIMESTAMP",
    "creado_en": "TIMESTAMP",
    "pregunta_sha256": "CHAR(64)",
}


@dataclass(frozen=True)
class Dialect:
    """Database-specific SQL generation. `key` is the column that uniquely identifies a question."""

    text_type: str
    key: str
    unique: str
    source: str
    stores_nul: bool

    @property
    def columns(self) -> list[str]:
        """The columns populated by a batch: all except `id`."""
        return list(dict.fromkeys([*VALIDATED_RESULTS.stored_columns[1:], self.key]))

    @property
    def storable(self) -> str:
        """A Spark SQL predicate for rows whose text and timestamp the database can store."""
        in_range = f"unix_seconds(created_at) BETWEEN {MIN_EPOCH_SECONDS} AND {MAX_EPOCH_SECONDS}"
        has_nul = (
            "contains(concat(question, reference_answer, generated_answer), char(0))"
        )
        return in_range if self.stores_nul else f"{in_range} AND NOT {has_nul}"

    def definitions(self, columns: Sequence[str] | None = None) -> str:
        columns = columns or self.columns
        return ", ".join(
            f"{name} {_COLUMN_TYPES.get(name, self.text_type)} NOT NULL"
            for name in columns
        )

    def create(self, table: str, first_id: int) -> str:
        identity = f"BIGINT GENERATED BY DEFAULT AS IDENTITY (START WITH {first_id}) PRIMARY KEY"
        return (
            f"CREATE TABLE {table} (id {identity}, {self.definitions()}, {self.unique})"
        )

    def update_known(self, table: str, staging_table: str) -> str:
        assignments = ", ".join(
            f"{column} = s.{column}" for column in _UPSERT_UPDATE_COLUMNS
        )
        return (
            f"MERGE INTO {table} t USING {self.source.format(staging_table)} s"
            f" ON t.{self.key} = s.{self.key} WHEN MATCHED THEN UPDATE SET {assignments}"
        )

    def insert_new(
        self, table: str, staging_table: str, *, with_ids: bool = False
    ) -> str:
        columns = ", ".join(["id", *self.columns] if with_ids else self.columns)
        return (
            f"INSERT INTO {table} ({columns}) SELECT {columns} FROM {self.source.format(staging_table)} s"
            f" WHERE NOT EXISTS (SELECT 1 FROM {table} t WHERE t.{self.key} = s.{self.key})"
        )

    def append(self, table: str, staging_table: str) -> str:
        columns = ", ".join(QA_RESULTS.stored_columns)
        source = self.source.format(staging_table)
        return f"INSERT INTO {table} ({columns}) SELECT {columns} FROM {source} s"


DIALECTS = {
    # Requires version 15 or later. A hash index supports questions of any length, and DISTINCT
    # deduplicates rows staged twice by a retried task.
    "postgresql": Dialect(
        text_type="TEXT",
        key="pregunta",
        unique="EXCLUDE USING hash (pregunta WITH =)",
        source="(SELECT DISTINCT * FROM {})",
        stores_nul=False,
    ),
    # Bundled with Spark, for single-machine use. Derby cannot index or compare CLOB columns.
    "derby": Dialect(
        text_type="CLOB",
        key="pregunta_sha256",
        unique="UNIQUE (pregunta_sha256)",
        source="{}",
        stores_nul=True,
    ),
}


def get_credentials() -> dict[str, str]:
    """Return the JDBC user and password from environment variables, where set."""
    env_vars = {"user": "GRADELOOP_DB_USER", "password": "GRADELOOP_DB_PASSWORD"}
    return {
        name: os.environ[env_var]
        for name, env_var in env_vars.items()
        if env_var in os.environ
    }


def get_embedded_url(spark: SparkSession, directory: str) -> str:
    """Return the URL of a Derby database in a local `directory`. Only this process can open it."""
    location = urlparse(directory)
    if not is_local_mode(spark) or location.scheme not in ("", "file"):
        raise ValueError("executors cannot share an embedded database; give a JDBC URL")
    os.makedirs(location.path, exist_ok=True)
    system = spark.sparkContext._jvm.java.lang.System
    system.setProperty("derby.stream.error.file", f"{location.path}/derby.log")
    system.setProperty("derby.storage.pageCacheSize", "8000")
    return f"jdbc:derby:{location.path}/derby;create=true"


class DatabaseTable(ABC):
    """A `table` at a JDBC `url`, read and written through up to `max_connections` connections.

    `properties` are JDBC connection properties and default to `get_credentials()`.
    """

    layout: Table
    default_name: str

    def __init__(
        self,
        spark: SparkSession,
        url: str,
        table: str | None = None,
        properties: Mapping[str, str] | None = None,
        max_connections: int = 8,
    ):
        table = table or self.default_name
        dialect_name = url.removeprefix("jdbc:").partition(":")[0]
        if dialect_name not in DIALECTS:
            raise ValueError(f"the JDBC URL must be for one of {', '.join(DIALECTS)}")
        if not table.isidentifier():
            raise ValueError(f"{table!r} is not a plain table name")
        self.spark = spark
        self.url = url
        self.table = table
        self.staging = f"{table}_gradeloop_staging"
        self.dialect = DIALECTS[dialect_name]
        self.storable = self.dialect.storable
        self.properties = get_credentials() if properties is None else dict(properties)
        self.connections = max_connections

    @abstractmethod
    def create(self, df: DataFrame) -> None:
        """Create the table and populate it from `df`."""

    @abstractmethod
    def _filled_columns(self) -> list[str]:
        """Return the columns populated by a batch, excluding `id`."""

    def exists(self) -> bool:
        return self._exists(self.table)

    def last_id(self) -> int:
        return self._id_range()[1]

    def read(self) -> DataFrame:
        """Read the table in parallel, partitioned by id range. Filters are pushed down."""
        min_id, max_id = self._id_range()
        partition_options = {
            "partitionColumn": "id",
            "lowerBound": min_id,
            "upperBound": max_id,
        }
        return self._scan(
            dbtable=self.table, numPartitions=self.connections, **partition_options
        )

    def _scan(self, **options: object) -> DataFrame:
        reader = self.spark.read.options(
            **self.properties, **options, preferTimestampNTZ=True
        )
        df = self.layout.from_stored(reader.load(format="jdbc", url=self.url))
        return with_columns(
            df, created_at="CAST(CAST(created_at AS STRING) || 'Z' AS TIMESTAMP)"
        )

    def _stage(self, df: DataFrame) -> None:
        columns = self._filled_columns()
        if self._exists(self.staging):
            self._execute(f"TRUNCATE TABLE {self.staging}")
        else:
            column_defs = self.dialect.definitions(columns)
            self._execute(f"CREATE TABLE {self.staging} (id BIGINT, {column_defs})")
        utc_df = with_columns(df, created_at="convert_timezone('UTC', created_at)")
        staging_df = self.layout.to_stored(
            utc_df, "sha2(question, 256) AS pregunta_sha256"
        )
        writer = staging_df.selectExpr("id", *columns).write
        writer.options(numPartitions=self.connections, batchsize=10_000).jdbc(
            self.url, self.staging, "append", self.properties
        )

    @contextmanager
    def _connection(self) -> Iterator[JavaObject]:
        java = self.spark.sparkContext._jvm.java
        properties = java.util.Properties()
        properties.update(self.properties)
        connection = java.sql.DriverManager.getConnection(self.url, properties)
        try:
            yield connection
        finally:
            connection.close()

    def _execute(self, *statements: str) -> None:
        """Execute the statements in a single transaction."""
        with self._connection() as connection:
            connection.setAutoCommit(False)
            try:
                for statement in statements:
                    connection.createStatement().executeUpdate(statement)
                connection.commit()
            except BaseException:
                connection.rollback()
                raise

    def _exists(self, table: str) -> bool:
        with self._connection() as connection:
            metadata = connection.getMetaData()
            name = (
                table.upper()
                if metadata.storesUpperCaseIdentifiers()
                else table.lower()
            )
            return metadata.getTables(None, connection.getSchema(), name, None).next()

    def _id_range(self) -> tuple[int, int]:
        """Return the minimum and maximum id, or (0, 0) if the table is empty."""
        with self._connection() as connection:
            query = f"SELECT min(id), max(id) FROM {self.table}"
            result_set = connection.createStatement().executeQuery(query)
            result_set.next()
            return result_set.getLong(1), result_set.getLong(2)


class ValidatedDatabase(DatabaseTable):
    """The validated results table, with one answer per question."""

    layout = VALIDATED_RESULTS
    default_name = VALIDATED_TABLE

    def create(self, df: DataFrame) -> None:
        last_id = df.selectExpr("greatest(max(id), 0)").first()[0]
        self._stage(df)
        self._execute(
            self.dialect.create(self.table, last_id + 1),
            self.dialect.insert_new(self.table, self.staging, with_ids=True),
        )

    def merge(self, df: DataFrame) -> None:
        """Idempotently upsert `df`, which must have one row per question.

        The database generates ids for new questions.
        """
        self._stage(with_columns(df, id="CAST(NULL AS BIGINT)"))
        self._execute(
            self.dialect.update_known(self.table, self.staging),
            self.dialect.insert_new(self.table, self.staging),
        )

    def _filled_columns(self) -> list[str]:
        return self.dialect.columns


class HistoryDatabase(DatabaseTable):
    """The append-only evaluation history table. Ids are assigned by the writer."""

    layout = QA_RESULTS
    default_name = HISTORY_TABLE

    def create(self, df: DataFrame) -> None:
        self._stage(df)
        column_defs = self.dialect.definitions(self._filled_columns())
        self._execute(
            f"CREATE TABLE {self.table} (id BIGINT PRIMARY KEY, {column_defs})",
            self.dialect.append(self.table, self.staging),
        )

    def append(self, df: DataFrame) -> None:
        """Append scored rows that already have `id` and `created_at`, adding their quality level.

        If a concurrent writer has used one of the ids, this fails and appends nothing.
        """
        self._stage(with_columns(df, level=quality_level("score")))
        self._execute(self.dialect.append(self.table, self.staging))

    def page(self, limit: int = 20, offset: int = 0) -> DataFrame:
        """Return `limit` rows after skipping `offset`, newest first, paginating in the database."""
        pagination_clause = (
            f"OFFSET {offset:d} ROWS FETCH NEXT {max(limit, 1):d} ROWS ONLY"
        )
        page_df = self._scan(
            query=f"SELECT * FROM {self.table} ORDER BY id DESC {pagination_clause}"
        )
        return (
            page_df.coalesce(1).sortWithinPartitions("id", ascending=False).limit(limit)
        )

    def _filled_columns(self) -> list[str]:
        return QA_RESULTS.stored_columns[1:]
