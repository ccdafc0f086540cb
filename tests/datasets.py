"""Small test datasets. All content, including the malformed messages, is synthetic."""

import csv
import io
import json
import random
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from gradeloop import settings
from gradeloop.sources import tables
from gradeloop.sources.tables import Table

START = datetime(2025, 4, 5, 22, 30, tzinfo=UTC)
ALL_TABLES = [table for table in vars(tables).values() if isinstance(table, Table)]

WORDS = ["sol", "luna", "mar", "río", "niño", "árbol", "λόγο", "дом", "山", "42"]
HOT_QUESTION = "¿Por qué el cielo es azul de día?"
QUESTIONS = [
    "",
    " ",
    "q",
    "Q",
    "q ",
    "NA",
    "café",
    "cafe\u0301",
    "🙂" * 80,
    'a "b", c\\',
    "one\ntwo\r\n",
    "${x} %s {0}",
    "why " * 900,
    *(f"title {n} with a body" for n in range(25)),
]

_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "boolean": pa.bool_(),
    "timestamp": pa.timestamp("us", "UTC"),
    "array<float>": pa.list_(pa.float32()),
}


def at(seconds: float) -> datetime:
    return START + timedelta(seconds=seconds)


def make_message(seq: int, topic: str, seconds: float = 0, **keys: object) -> tuple:
    """Return a message log row with the given keys as its JSON payload."""
    return seq, topic, 0, seq, at(seconds), json.dumps(keys)


def append_rows(data_dir: Path | str, table: Table, rows: list[tuple]) -> None:
    """Append the rows to the table as a new Parquet file."""
    columns = dict(column.split() for column in table.schema.split(","))
    schema = pa.schema({name: _ARROW_TYPES[dtype] for name, dtype in columns.items()})
    table_dir = Path(table.path(str(data_dir)))
    table_dir.mkdir(parents=True, exist_ok=True)
    data = pa.Table.from_pylist(
        [dict(zip(columns, row, strict=True)) for row in rows], schema
    )
    pq.write_table(data, table_dir / f"{len(list(table_dir.iterdir()))}.parquet")


def read_rows(data_dir: str, table: Table) -> list[tuple]:
    """Return the table's rows sorted by the first column."""
    rows = pq.read_table(table.path(data_dir), columns=table.stored_columns).to_pylist()
    return sorted((tuple(row.values()) for row in rows), key=lambda row: row[0])


def write_dataset(data_dir: Path, rows: dict[Table, list[tuple]]) -> str:
    """Write a dataset with token vectors for `WORDS`. Other tables default to empty."""
    gauss = random.Random(1).gauss
    weights = [
        (word, *([gauss() for _ in range(64)] for _ in range(2))) for word in WORDS
    ]
    for table in ALL_TABLES:
        append_rows(
            data_dir, table, {tables.ENCODER_WEIGHTS: weights, **rows}.get(table, [])
        )
    return str(data_dir)


class _EdgeCaseGenerator(random.Random):
    def pick(self, *values: object) -> object:
        return self.choice(values)

    def ids(self, count: int) -> list[int]:
        """Return shuffled IDs with gaps: some negative, some small, some beyond double precision."""
        bases = (-5000, 0, 2**32, 2**60)
        return [
            self.choice(bases) + offset
            for offset in self.sample(range(3 * count), count)
        ]

    def question(self) -> str:
        return HOT_QUESTION if self.random() < 1 / 3 else self.choice(QUESTIONS)

    def text(self) -> str:
        if self.random() < 0.15:
            return self.pick(
                "", " \u00a0\u3000", "unknown words", "NA", "mar_sol " * 400, "\r"
            )
        words = self.choices(
            WORDS, [6, 5, 4, 1, 1, 1, 1, 1, 1, 1], k=self.randint(1, 6)
        )
        text = self.pick(" ", ", ", '"\n', "\\").join(words)
        return self.pick(text, text, text.upper(), f"\u2003 {text}\t\x85")

    def maybe(self, value: object) -> object:
        return None if self.random() < 0.08 else value

    def time(self) -> datetime:
        """Return timestamps that often tie or fall exactly one minute or one time slot apart."""
        hours = self.pick(0, 0, 0, 0, 0, 0, 1.5, 27)
        return at(
            hours * 3600 + self.randint(-40, 40) * 30 + self.pick(0, 0, 0, 1e-6, -1e-6)
        )

    def score(self) -> float:
        return self.pick(
            0.0, 0.15, 0.5, 0.6, 0.7, 0.75, 1.0, self.random(), self.random()
        )

    def payload(self) -> str | None:
        if self.random() < 0.06:
            return self.pick(
                None, "", " ", "[]", "null", "7", '"x"', '{"pregunta": "cut', "{} {}"
            )
        attempt = self.pick(
            1, 1, 1, 2, 2, 2, "2", 3, 4, 0, -1, None, "dos", 2.5, True, 2**31
        )
        fields = {
            "pregunta": self.pick(*[self.question()] * 30, None, 5, ["q"]),
            self.pick("respuesta_original", "respuesta_yahoo"): self.maybe(self.text()),
            "respuesta_llm": self.pick(*[self.text()] * 15, None, False),
            self.pick(
                "intento", "intentos", "reintentos", "intentos_realizados"
            ): attempt,
            "score": self.pick(
                *[self.score()] * 12, "0.61", -2, 1e-3, None, "alto", "NaN", {}
            ),
            "retry_delay": self.pick(
                0,
                30,
                2.5,
                1e-6,
                "7",
                9000,
                -5,
                None,
                "inf",
                {},
                {"seconds": 45},
                {"seconds": None},
            ),
            "timestamp": self.pick(
                1700000000.25, "2023-11-14T22:13:20.250000", "pronto", None, 5
            ),
            self.pick(
                "error_tipo", "error_mensaje", "motivo_reintento", "Ñ"
            ): self.pick("x", 1),
        }
        sampled = [item for item in fields.items() if self.random() < 0.93]
        return json.dumps(
            dict(self.sample(sampled, len(sampled))), ensure_ascii=self.random() < 0.5
        )

    def corpus_fields(self) -> list:
        title, body = self.pick(
            (f"title {self.randint(0, 30)}", "with a body"),
            (f"title {self.randint(0, 30)}", "with a body"),
            ("🙂" * 9, "x" * self.pick(9, 10, 1990, 1991)),
            (' "quoted", \\ ', "line\nbreak and more text"),
            (self.pick("NA", "", "null", " NA", " "), "a body that is long enough"),
        )
        return [
            self.maybe(value)
            for value in (self.randint(0, 11), title, body, self.text())
        ]

    def csv_file(self, layout: str) -> str:
        if layout == "raw":
            edge_classes = (
                "+3",
                "03",
                " 3",
                "3.0",
                "clase",
                "99999999999",
                "-1",
                "٣",
                "3\n",
            )
            records = [self.corpus_fields() for _ in range(self.pick(0, 5, 60))]
            records += [
                [self.choice(edge_classes), *self.corpus_fields()[1:]] for _ in range(3)
            ]
        else:
            columns = [
                "pregunta",
                "respuesta",
                "mejor_respuesta",
                "pregunta",
                "nota",
                "Pregunta",
            ]
            header = self.pick([], ["filler"] * 9) + self.sample(
                columns, self.randint(2, 5)
            )
            records = [header] + [
                [self.maybe(self.text()) for _ in header] for _ in range(12)
            ]
        records += [
            self.pick(r[:2], [*r, ""], [*r, "", "x"], r, []) for r in records[-5:]
        ]
        buffer = io.StringIO()
        line_ending = self.pick("\n", "\r\n")
        quoting = self.pick(csv.QUOTE_MINIMAL, csv.QUOTE_ALL)
        cleaned = [
            [f.replace("\r", " ") if isinstance(f, str) else f for f in r]
            for r in records
        ]
        csv.writer(buffer, lineterminator=line_ending, quoting=quoting).writerows(
            cleaned
        )
        return self.pick(buffer.getvalue(), buffer.getvalue().removesuffix(line_ending))

    def vector(self) -> list | None:
        values = [self.gauss() * self.pick(1, 1, 1e30, 1e-30) for _ in range(4)]
        corrupted = [*values[1:], self.pick(None, float("nan"), float("-inf"))]
        return self.pick(*[values] * 6, None, [], [0.0] * 4, values[1:], corrupted)


def make_edge_case_tables(seed: int = 7) -> dict[Table, list[tuple]]:
    """Return rows with nulls, ties, duplicates and boundary values. A third share one question."""
    gen = _EdgeCaseGenerator(seed)
    ids = gen.ids
    maybe = gen.maybe
    pick = gen.pick
    question = gen.question
    text = gen.text
    requests = [
        (
            i,
            gen.time(),
            maybe(question()),
            maybe(text()),
            pick(False, False, None, True),
        )
        for i in ids(420)
    ]
    topics = (
        *settings.TOPICS,
        settings.ANSWERS_TOPIC,
        *[settings.REQUESTS_TOPIC] * 4,
        "otro",
    )
    statuses = (*[200] * 9, 429, 429, 500, 503, 400, 504, None)
    endpoints = (*["verificar"] * 50, *["almacenar"] * 20, "limpiar", "otro")
    hot_replies = [
        (-9001, HOT_QUESTION, 1, 200, "sol mar", None),
        (-9002, HOT_QUESTION, 2, 503, "sol mar", None),
    ]
    return {
        tables.CORPUS_FILES: [
            *(
                (f"{n}.csv", layout, gen.csv_file(layout))
                for n, layout in enumerate(["raw", "qa"] * 9)
            ),
            ("empty-raw.csv", "raw", ""),
            ("empty-qa.csv", "qa", ""),
        ],
        tables.CORPUS_ROWS: [(i, *gen.corpus_fields()) for i in ids(500)],
        tables.QA_PAIRS: [(i, maybe(question()), maybe(text())) for i in ids(200)],
        tables.QUESTION_REQUESTS: requests + gen.choices(requests, k=40),
        tables.MODEL_REPLIES: hot_replies
        + [
            (
                i,
                question(),
                gen.randint(0, 4),
                pick(*statuses),
                maybe(text()),
                pick(None, "error"),
            )
            for i in ids(600)
        ],
        tables.TOPIC_MESSAGES: [
            (i, pick(*topics), gen.randint(0, 2), 50 + 2 * n, gen.time(), gen.payload())
            for n, i in enumerate(ids(1500))
        ],
        tables.VALIDATED_RESULTS: [
            (i, q, text(), text(), gen.score(), gen.randint(0, 3), gen.time())
            for i, q in zip(ids(13), QUESTIONS[2::3])
        ],
        tables.QA_RESULTS: [
            (
                *(i, question(), text(), pick(*[text()] * 6, "[ERROR: x]")),
                *(gen.score(), "alta", gen.time()),
            )
            for i in {7, 101, *ids(150)}
        ],
        tables.STORED_QUESTIONS: [
            (
                *(
                    i,
                    q,
                    text(),
                    maybe(text()),
                    maybe(pick(gen.score(), gen.score(), float("nan"))),
                ),
                *(maybe(gen.randint(1, 9)), maybe(gen.time()), maybe(gen.time())),
            )
            for i, q in zip(ids(20), [HOT_QUESTION, *QUESTIONS[::2]])
        ],
        tables.CACHE_CALLS: [
            (i, pick(*endpoints), maybe(question()), maybe(text()), maybe(gen.score()))
            for i in ids(500)
        ],
        tables.VECTOR_PAIRS: [(i, gen.vector(), gen.vector()) for i in ids(120)],
    }
