"""Small synthetic text corpora for tests."""

import random
import re
import zlib

import pyarrow as pa
import pyarrow.parquet as pq

DOCUMENTS_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
        "n_chars": pa.int64(),
    }
)
_SYLLABLES = "ka lo mi nu pe ra si to vu wé xa yo zü bri sta".split()


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def assign_fold(doc_id):
    return None if doc_id is None else zlib.crc32(str(doc_id).encode()) % 5


def generate_text(seed, n_words=80):
    """Generate sentences of synthetic words. Texts from different seeds share no long word n-grams."""
    rng = random.Random(seed)
    words = [
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(n_words)
    ]
    return "".join(
        word + rng.choices([" ", ", ", ". ", ".\n"], [20, 2, 2, 1])[0] for word in words
    ).rstrip()


def make_edge_case_rows():
    """Return ``(doc_id, text)`` rows with nulls, empty and long texts, a duplicate row, and one ID with two texts."""
    return [
        (1, generate_text(1)),
        (2, None),
        (3, ""),
        (4, " \t\r\n\x0b\x0c"),
        (5, generate_text(5, 30_000)),
        (6, generate_text(1)),
        (7, generate_text(7)),
        (7, generate_text(7)),
        (8, generate_text(8)),
        (8, generate_text(9) + " " + generate_text(8)),
        (None, generate_text(10) + " " + generate_text(7)),
        (None, None),
        (-11, "x"),
        (12, "日本語 \x00 😀 É́ it's <|endoftext|> end"),
        (2**40, "a" * 5000),
    ]


def make_documents_table(rows):
    """Build an Arrow table from ``(doc_id, text)`` or ``(doc_id, text, source)`` tuples, leaving other columns null."""
    return pa.Table.from_pylist(
        [dict(zip(("doc_id", "text", "source"), row)) for row in rows], DOCUMENTS_SCHEMA
    )


def make_documents_df(spark, rows, clashing=(), n_partitions=3):
    """Build a DataFrame from ``make_documents_table``, with an extra string column for each name in ``clashing``."""
    table = make_documents_table(rows)
    for name in clashing:
        table = table.append_column(name, pa.array(["extra"] * len(rows), pa.string()))
    return spark.createDataFrame(table).repartition(n_partitions)


def write_dataset(data_dir, rows, labels=()):
    """Write documents and ``(doc_id, quality, toxic)`` labels to ``data_dir`` as Parquet and return its path."""
    schema = pa.schema(
        {"doc_id": pa.int64(), "quality": pa.int32(), "toxic": pa.int32()}
    )
    labels_table = pa.Table.from_pylist(
        [dict(zip(schema.names, row)) for row in labels], schema
    )
    pq.write_table(make_documents_table(rows), data_dir / "documents.parquet")
    pq.write_table(labels_table, data_dir / "labels.parquet")
    return str(data_dir)


def read_rows(data_dir, table="documents", columns=("doc_id", "text")):
    arrow_table = pq.read_table(f"{data_dir}/{table}.parquet", columns=list(columns))
    return [tuple(row.values()) for row in arrow_table.to_pylist()]


def collect_sorted_tuples(df, *columns):
    """Collect a DataFrame's rows as tuples in a deterministic, null-safe order."""
    table = (df.select(*columns) if columns else df).toArrow()
    return sort_rows(zip(*(column.to_pylist() for column in table.columns)))


def sort_rows(rows):
    return sorted(rows, key=repr)
