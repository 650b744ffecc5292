"""Test corpus builders. Every text, name, number and credential in these tests is synthetic."""

import random
from collections.abc import Iterable
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tillhouse.session import create_literal_dataframe

Document = tuple[int | None, str | None]

# Names that the operators use for their own output and intermediate columns.
CONFLICTING_COLUMN_NAMES = (
    "score",
    "spans",
    "size",
    "row",
    "place",
    "tokens",
    "ids",
    "label",
    "verdict",
    "shard",
    "piece",
    "a.b",
)

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\v\f ",
    "one",
    "É é\u00a0x\u2028y \x1c\x85 😀😀 nul\0byte",
    "<|endoftext|> it's  two   spaces\n\n\nand 12345 漢字 ",
    "x" * 3_000,
]

INSULTS = ["dolt", "nitwit", "numbskull", "blockhead", "dunce"]

_SYLLABLES = "ba ce di fo gu ha ke li mo nu pa re si to vu wa".split()
_WORDS = ["the", "of", "and", "to", "in"] * 60 + [
    "".join(random.Random(n).choices(_SYLLABLES, k=2 + n % 3)) for n in range(700)
]


def prose(seed: int, words: int = 120) -> str:
    rng = random.Random(seed)
    sampled_words = rng.choices(_WORDS, k=words)
    sentences = (
        " ".join(sampled_words[start : start + 9]).capitalize() + "."
        for start in range(0, words, 9)
    )
    return "".join(sentence + rng.choice("  \n") for sentence in sentences).rstrip()


def junk(seed: int) -> str:
    """Generate low-quality text by corrupting prose with symbols, all-caps exclamations or repeated words."""
    words = prose(seed).split()
    if seed % 3 == 0:
        return " ".join(word + "#$%"[len(word) % 3] * 3 for word in words)
    if seed % 3 == 1:
        return " ".join(word.upper() + "!!" for word in words)
    return " ".join(word for word in words[:6] for _ in range(20))


def abuse(seed: int) -> str:
    rng = random.Random(seed)
    words = prose(seed).split()
    for insult in rng.sample(INSULTS, 3):
        words.insert(rng.randrange(len(words)), insult)
    return " ".join(words)


def apply_random_edits(text: str, num_edits: int, rng: random.Random) -> str:
    words = text.split()
    for _ in range(num_edits):
        words[rng.randrange(len(words))] = f"edit{rng.randrange(3)}"
    return " ".join(words)


def make_edge_case_documents(first_id: int = 9_000) -> list[Document]:
    """Return documents covering the edge-case texts, a duplicate row, a null ID and a negative ID."""
    return [
        *enumerate(EDGE_CASE_TEXTS, first_id),
        *[(first_id - 1, prose(-1))] * 2,
        (None, prose(7_001)),
        (-5, prose(7_002)),
    ]


def corpus(spark: SparkSession, documents: Iterable[Document]) -> DataFrame:
    """Create a documents DataFrame with extra columns that exercise column name collisions."""
    docs = create_literal_dataframe(
        spark, documents, "doc_id long, text string"
    ).coalesce(2)
    return docs.select(
        "*", *(lit("extra").alias(name) for name in CONFLICTING_COLUMN_NAMES)
    )


def write_corpus(
    folder: Path, documents: list[Document], labels: Iterable[tuple] = ()
) -> str:
    """Write the documents and labels tables as Parquet. Each label is a `(doc_id, quality, toxic)` tuple."""

    def write_parquet(name: str, schema: pa.Schema, rows: Iterable[tuple]) -> None:
        table = pa.Table.from_pylist(
            [dict(zip(schema.names, row)) for row in rows], schema
        )
        pq.write_table(table, folder / f"{name}.parquet")

    str_type, long_type = pa.string(), pa.int64()
    doc_schema = pa.schema(
        {
            "doc_id": long_type,
            "text": str_type,
            "lang": str_type,
            "source": str_type,
            "n_chars": long_type,
        }
    )
    write_parquet(
        "documents",
        doc_schema,
        [(doc_id, text, "en", None, len(text or "")) for doc_id, text in documents],
    )
    write_parquet(
        "labels",
        pa.schema({"doc_id": long_type, "quality": pa.int32(), "toxic": pa.int32()}),
        labels,
    )
    return str(folder)


def read_rows(folder: str, table_name: str, *columns: str) -> list[tuple]:
    return list(
        zip(
            *pq.read_table(f"{folder}/{table_name}.parquet", columns=list(columns))
            .to_pydict()
            .values()
        )
    )


def sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    """Sorted with nulls first, as `tests.comparison.rows` sorts."""
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])
