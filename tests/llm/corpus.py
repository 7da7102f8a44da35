"""Helpers for building small synthetic corpora, and a pure-Python reference word tokenizer."""

from __future__ import annotations

import random
import re
import string
from collections import Counter
from collections.abc import Iterable

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import functions as F

DOCUMENT_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        **dict.fromkeys(["text", "lang", "source"], pa.string()),
        "n_chars": pa.int64(),
    }
)

SYLLABLES = {
    "en": "th er on an re he in ed nd ha ing wh".split(),
    "de": "sch ung ein ich keit ver pf tz ü ö ß ge".split(),
    "es": "ción os as ez ll ñ ado mente í ja rr ue".split(),
}

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c ",
    "one",
    "  Two\x0bWORDS \n",
    "no\u00a0break\u2003here\x1c\x85 İ ẞ ÉÉ éé",
    "\x00 nul \x00",
    "12 34 !!",
    "日本語のテキスト 😀😀 a\u0301",
]

# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = "key document owner spans kept block slot lane rank count words id score node size".split()

_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def words(text: str | None, lower: bool = True) -> list[str]:
    """Split text on ASCII whitespace, lowercasing ASCII letters by default."""
    return re.findall(
        r"[^\x20\x09-\x0D]+", (text or "").translate(_LOWER) if lower else text or ""
    )


def generate_text(rng: random.Random, n_words: int, lang: str = "en") -> str:
    """Generate random words from the syllables of the given language."""
    return " ".join(
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 3)))
        for _ in range(n_words)
    )


def make_document_rows(texts: Iterable[str | None], **columns) -> list[dict]:
    """Build document rows with sequential IDs starting at 0."""
    return [
        {"doc_id": doc_id, "text": text, **columns} for doc_id, text in enumerate(texts)
    ]


def with_edge_case_rows(rows: list[dict]) -> list[dict]:
    """Return the rows plus edge-case texts, a duplicate row, a duplicate ID with new text, and null IDs."""
    next_id = max(row["doc_id"] for row in rows) + 1
    return [
        *rows,
        *(
            {"doc_id": next_id + n, "text": text}
            for n, text in enumerate(EDGE_CASE_TEXTS)
        ),
        rows[0],
        rows[1] | {"text": "another text under the same id"},
        rows[2] | {"doc_id": None},
        {"doc_id": None, "text": None},
    ]


def create_documents_df(spark, rows: list[dict]):
    """Create a multi-partition documents DataFrame with extra columns that collide with internal names."""
    docs_df = spark.createDataFrame(
        pa.Table.from_pylist(rows, DOCUMENT_SCHEMA)
    ).repartition(3)
    return docs_df.withColumns(
        {name: F.lit("extra") for name in [*CONFLICTING_COLUMN_NAMES, "odd.name"]}
    )


def write(
    folder, name: str, rows: list[dict], schema: pa.Schema = DOCUMENT_SCHEMA
) -> str:
    """Write the rows as a Parquet table in the folder, and return the folder path."""
    pq.write_table(pa.Table.from_pylist(rows, schema), folder / f"{name}.parquet")
    return str(folder)


def collect_row_counts(df, *columns: str) -> Counter:
    """Collect a DataFrame, or selected columns, into a Counter for order-insensitive comparison."""
    return Counter(map(tuple, (df.select(*columns) if columns else df).collect()))
