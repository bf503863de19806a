"""Small test corpora. All text is synthetic."""

import os
import random

import pyarrow.parquet as pq

from starstream.session import create_small_df

SYLLABLES = ["ka", "to", "ri", "ne", "sú", "lo", "mi", "ß", "dan", "pe", "Vo", "猫"]
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n",
    "x",
    "Ünï çödé 🙂 wide space",
    "a\x00b\x1fc\x0bd\x0ce",
]


def generate_prose(seed, n_words, syllables=SYLLABLES):
    rng = random.Random(seed)
    words = (
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(n_words)
    )
    return "".join(
        word + rng.choices([" ", ". ", ".\n"], [20, 2, 1])[0] for word in words
    )[:-1]


def documents(spark, texts, ids=None, **extra_columns):
    """Build a multi-partition DataFrame of texts, adding ``extra_columns`` as string columns."""
    ids = range(len(texts)) if ids is None else ids
    columns = ["doc_id", "text", *extra_columns]
    rows = [
        dict(zip(columns, values))
        for values in zip(ids, texts, *extra_columns.values())
    ]
    schema = ", ".join(["doc_id long", *(f"`{name}` string" for name in columns[1:])])
    return create_small_df(spark, rows, schema)


def collect_sorted_by_id(df):
    return sorted(df.collect(), key=lambda row: (row.doc_id is None, row.doc_id))


def read_texts(data_dir):
    table = pq.read_table(os.path.join(data_dir, "documents.parquet")).sort_by("doc_id")
    return table["text"].to_pylist()
