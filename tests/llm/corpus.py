"""Helpers for building small test corpora. All texts are synthetic."""

import os
import random
import re
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from claimdesk.llm.tables import SCHEMAS
from claimdesk.session import literal_rows

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "One TWO three",
    "1234 5678 !!!",
    "no\xa0break em\x85next \x00 \x01 \x1c",
    "ÉCOLE İstanbul ΟΔΟΣ e\u0301 \u0301 😀 漢字 <|endoftext|> ▁",
    "a\nb\na\n \n \na\r\n#*$%&|<>",
    "la " * 120,
    "x" * 3000,
]

# Names that collide with the operators' internal columns.
CLASHING_COLUMNS = (
    "row",
    "key",
    "key_check",
    "node",
    "count",
    "stratum",
    "cutoffs",
    "size",
    "draw",
    "spans",
    "a.b `c`",
)


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0d]+", text or "")


def lower_ascii(text):
    return (text or "").encode().lower().decode()


def prose(seed, num_words, vocab_size=5000):
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(vocab_size)}" for _ in range(num_words))


def with_edge_case_rows(texts):
    """Return ``(doc_id, text)`` rows for ``texts``, plus edge case texts, null ids, a duplicate id and a duplicate row."""
    rows = list(enumerate([*texts, *EDGE_CASE_TEXTS]))
    return [
        *rows,
        (None, prose("null id", 70)),
        (None, None),
        (0, prose("same id", 70)),
        rows[1],
    ]


def documents(spark, rows):
    """Create a documents DataFrame from ``(doc_id, text[, lang[, source]])`` tuples."""
    padded = [(*row, None, None)[:4] + (row[1] and len(row[1]) or 0,) for row in rows]
    return literal_rows(spark, padded, SCHEMAS["documents"]).coalesce(2)


def with_clashing_columns(docs_df):
    return docs_df.withColumns(dict.fromkeys(CLASHING_COLUMNS, docs_df["n_chars"]))


def write_table(directory, name, schema, rows):
    table = pa.Table.from_pylist(
        [dict(zip(schema, row)) for row in rows], pa.schema(schema)
    )
    pq.write_table(table, Path(directory) / f"{name}.parquet")


def tokenizer_file(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def uses_python_worker(df):
    return (
        re.search(
            "Python|Pandas|Arrow", df._jdf.queryExecution().executedPlan().toString()
        )
        is not None
    )
