"""Small test corpora. All texts are synthetic."""

import random
from collections import Counter

import pyarrow as pa
import pyarrow.parquet as pq

# Column names that the operators also use, for testing name collisions.
CONFLICTING_COLUMN_NAMES = (
    "group kept label rank score slot start text_key fingerprint n ids digest".split()
)


def generate_text(seed, n_words, n_kinds=5000):
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(n_kinds)}" for _ in range(n_words))


EDGE_CASE_ROWS = [
    (1, None),
    (2, ""),
    (3, " \t\r\n\x0b\x0c "),
    (4, "one"),
    (5, "Ünïcode stays 漢字 😀 İß\x00\x1f end  it's\n\n\n'll <|endoftext|>!"),
    (6, generate_text(1, 120)),
    (6, generate_text(1, 120)),
    (7, generate_text(1, 120).replace(" ", " \n")),
    (8, generate_text(2, 70)),
    (8, generate_text(1, 120)),
    (None, generate_text(2, 70)),
    (None, generate_text(3, 60)),
    (-(2**63), generate_text(4, 55)),
    (2**63 - 2, generate_text(4, 55).upper()),
    (9, generate_text(5, 60_000)),
    (10, "x" * 40_000 + " " + generate_text(5, 300)),
]


def documents(spark, rows):
    """Build a multi-partition DataFrame with a null column and extra columns that collide with operator columns."""
    ids, texts = zip(*rows) if rows else ((), ())
    columns = {
        "doc_id": pa.array(ids, pa.int64()),
        "text": pa.array(texts, pa.string()),
    }
    extra_columns = {"lang": pa.nulls(len(rows), pa.string())} | dict.fromkeys(
        CONFLICTING_COLUMN_NAMES, pa.repeat("clash", len(rows))
    )
    return spark.createDataFrame(pa.table(columns | extra_columns)).coalesce(3)


def labels(spark, column, rows):
    return spark.createDataFrame(rows, f"doc_id long, {column} int")


def stored(data_dir, table_name, *columns):
    return list(
        zip(
            *pq.read_table(f"{data_dir}/{table_name}.parquet", columns=list(columns))
            .to_pydict()
            .values()
        )
    )


def collect_multiset(df, *columns):
    """Collect a DataFrame's rows into a multiset, converting lists to tuples."""
    values = (df.select(*columns) if columns else df).toArrow().to_pydict().values()
    return Counter(
        tuple(tuple(value) if isinstance(value, list) else value for value in row)
        for row in zip(*values)
    )
