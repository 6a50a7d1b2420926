"""Small synthetic corpora. All words are generated for the tests."""

import random
from collections import Counter

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

SYLLABLES = {
    "aa": ["th", "er", "ing", "on", "an", "ble", "sh", "ed", "wh", "ou", "ly"],
    "bb": ["sch", "ung", "ein", "keit", "ä", "zu", "pf", "ver", "ö", "ge", "lich"],
    "cc": ["ción", "os", "que", "ñ", "ado", "mi", "ja", "í", "co", "ra", "ez"],
}

# Names of temporary columns used internally by the operators.
CLASHING_NAMES = (
    "document _document Copy dropped lines line position key version _doc_id found label component "
    "_salt range before start shard share n_shares origin a.b"
).split()


def prose(seed: int, n_words: int = 60, language: str = "aa") -> str:
    rng = random.Random(f"{language}{seed}")
    words = (
        "".join(rng.choices(SYLLABLES[language], k=rng.randint(1, 4)))
        for _ in range(n_words)
    )
    return " ".join(words)


def make_df(spark: SparkSession, rows, **column_types) -> DataFrame:
    """Build a DataFrame from tuples, using the given column names and Arrow types."""
    row_dicts = [dict(zip(column_types, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(row_dicts, pa.schema(column_types))
    )


def make_documents_df(spark: SparkSession, rows) -> DataFrame:
    return make_df(spark, rows, doc_id="int64", text="string")


def make_embeddings_df(spark: SparkSession, rows) -> DataFrame:
    return make_df(spark, rows, vec_id="int64", embedding=pa.list_(pa.float64()))


def add_clashing_columns(df: DataFrame, *output_columns: str) -> DataFrame:
    """Add columns whose names collide with internal columns and with ``output_columns``."""
    return df.withColumns(
        {name: lit("own") for name in (*CLASHING_NAMES, *output_columns)}
    )


def assert_clashing_columns_preserved(result: pa.Table) -> None:
    assert len(set(result.column_names)) == result.num_columns
    assert all(set(result[name].to_pylist()) == {"own"} for name in CLASHING_NAMES)


def count_row_occurrences(result: DataFrame | pa.Table, *columns: str) -> Counter:
    """Count occurrences of each distinct row over ``columns`` (all columns by default)."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    return Counter(
        zip(*[table[column].to_pylist() for column in columns or table.column_names])
    )


def read_recorded_rows(data_dir: str, table_name: str, *columns: str) -> list[tuple]:
    table = pq.read_table(f"{data_dir}/{table_name}.parquet")
    return list(zip(*[table[column].to_pylist() for column in columns]))


def make_edge_case_documents() -> list[tuple]:
    """Return null, empty and very long texts, null and extreme ids, and duplicate rows and ids."""
    shared_text = prose(1) + "\n" + prose(2)
    long_text = prose(3, 70_000)
    return [
        (1, None),
        (2, ""),
        (3, " \t\n\x0b\x0c\r"),
        (4, "ONE"),
        (5, "É İ\x00 \U0001f600 二"),
        (7, shared_text),
        (7, shared_text),
        (7, prose(4)),
        (9, shared_text),
        (9, shared_text),
        (9, prose(5) + "\n" + prose(4)),
        (None, shared_text),
        (None, prose(6)),
        (None, None),
        (2**63 - 1, long_text + "\n" + shared_text),
        (-(2**63), long_text[-300:]),
    ]
