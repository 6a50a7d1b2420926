"""Remove lines duplicated across documents, such as menus and licence notices.

Uses only built-in Spark functions. Lines are shuffled as 128-bit hashes, and each text is
shuffled once, for the join with the line positions to drop.
"""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    btrim,
    coalesce,
    collect_set,
    count,
    get,
    left,
    length,
    lit,
    lower,
    octet_length,
    posexplode,
    sequence,
    size,
    spark_partition_id,
    split,
    struct,
    transform,
    translate,
    when,
    xxhash64,
)

from quotegauge.llm.frames import (
    columns_except,
    document_key,
    salted_left_join,
    unique_column_name,
)
from quotegauge.llm.repeats import Repeats
from quotegauge.session import truncate_lineage

_WHITESPACE = " \t\n\x0b\x0c\r"


def _split_lines() -> Column:
    return split(coalesce(F.col("text"), lit("")), "\n")


def _lower_ascii(line: Column) -> Column:
    # ``lower`` is much faster than ``translate``, but would also change letters outside A-Z.
    is_ascii = octet_length(line) == length(line)
    translated = translate(line, ascii_uppercase, ascii_lowercase)
    return when(is_ascii, lower(line)).otherwise(translated)


def _hash_lines(docs: DataFrame, min_length: int) -> DataFrame:
    """Return (document, position, line_hash) for lines that meet ``min_length`` after trimming."""
    line_hash = struct(
        xxhash64("key").alias("low"), xxhash64(lit(1), "key").alias("high")
    )
    return (
        docs.filter(F.col("doc_id").isNotNull())
        .select(document_key().alias("document"), "text")
        .select("document", posexplode(_split_lines()).alias("position", "line"))
        .withColumn("line", btrim("line", lit(_WHITESPACE)))
        .filter(length(left("line", lit(min_length))) == min_length)
        .withColumn("key", _lower_ascii(F.col("line")))
        .select("document", "position", line_hash.alias("line_hash"))
    )


def _find_duplicate_positions(
    docs: DataFrame, min_documents: int, min_length: int
) -> DataFrame:
    hashed = _hash_lines(docs, min_length)
    lines = truncate_lineage(hashed.withColumn("origin", spark_partition_id()))
    doc_id = F.col("document.doc_id")
    duplicates = (
        lines.select("line_hash", doc_id)
        .distinct()
        .groupBy("line_hash")
        .agg(count("*").alias("n_documents"), F.min("doc_id").alias("keeper"))
        .filter(F.col("n_documents") >= min_documents)
    )
    return (
        salted_left_join(
            lines, duplicates, "line_hash", salt_by=struct("document", "origin")
        )
        .filter(doc_id != F.col("keeper"))
        .groupBy("document")
        .agg(collect_set("position"))
    )


def drop_repeated_lines(
    docs: DataFrame, min_documents: int = 2, min_length: int = 10
) -> DataFrame:
    """Drop duplicate lines from ``text``, and add ``n_lines`` (original count) and ``n_dropped``.

    Lines are split on ``\\n`` and compared after trimming ASCII whitespace and lowercasing A-Z.
    A line of at least ``min_length`` characters that appears under ``min_documents`` or more ids
    is kept only under the smallest id, which retains every occurrence.

    A null or empty text counts as one empty line and is returned empty. Rows that share an id count
    as one document, but each gets a result for its own text. Rows with a null id cannot be ordered,
    so they keep all their lines and do not affect other rows.
    """
    key_col, dropped_col, lines_col = (
        unique_column_name(docs, name) for name in ("document", "dropped", "lines")
    )
    duplicates = _find_duplicate_positions(docs, min_documents, min_length).toDF(
        key_col, dropped_col
    )
    dropped_positions = coalesce(F.col(dropped_col), array().cast("array<int>"))
    kept_positions = array_except(
        sequence(lit(0), size(lines_col) - 1), dropped_positions
    )
    outputs = {
        "text": array_join(
            transform(kept_positions, lambda pos: get(lines_col, pos)), "\n"
        ),
        "n_lines": size(lines_col).cast("long"),
        "n_dropped": size(dropped_positions).cast("long"),
    }
    return (
        Repeats.of(docs)
        .join(docs.withColumn(key_col, document_key()), duplicates, key_col)
        .withColumn(lines_col, _split_lines())
        .select(
            *columns_except(docs, outputs),
            *[col.alias(name) for name, col in outputs.items()]
        )
    )
