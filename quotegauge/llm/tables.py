"""Read a corpus's Parquet tables and materialize intermediate tables in shared storage."""

from pyspark.sql import DataFrame, SparkSession

from quotegauge.session import create_temp_path
from quotegauge.sources import filesystem

DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")
# A Parquet file below this size usually has a single row group, which only one task can read.
_ROW_GROUP_BYTES = 128 * 2**20


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the ``documents``, ``labels`` or ``embeddings`` table."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the documents, repartitioning if the files are too few and small to use all cores."""
    docs = read_table(spark, data_dir, "documents")
    n_cores = spark.sparkContext.defaultParallelism
    files = docs.inputFiles()
    sizes = (filesystem.get_total_bytes(spark, file) for file in files)
    if len(files) < n_cores and all(size < _ROW_GROUP_BYTES for size in sizes):
        return docs.repartition(n_cores)
    return docs


def materialize_table(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` to a new Parquet table in shared storage and read it back.

    Like a checkpoint, it survives executor loss, but it is compressed and supports column pruning.
    """
    spark = df.sparkSession
    path = create_temp_path(spark, label)
    df.write.parquet(path, compression="zstd")
    return spark.read.schema(df.schema).parquet(path)
