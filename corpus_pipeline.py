"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes (spark, docs, sf_dir) and processes the full output of the previous stage. All but
the last return only the columns of the documents table. Every stage accepts empty input, and a
null in any column other than ``text`` never causes a document to be dropped.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length

from quotegauge.llm import parameters
from quotegauge.llm.credentials import redact_secrets
from quotegauge.llm.language import LanguageIdentifier
from quotegauge.llm.packing import assemble_sequences, pack_documents
from quotegauge.llm.repeated_lines import drop_repeated_lines
from quotegauge.llm.simhash import drop_near_duplicates
from quotegauge.llm.tables import DOCUMENT_COLUMNS, read_documents, materialize_table
from quotegauge.session import build_session


def _refresh_char_counts(docs: DataFrame) -> DataFrame:
    return docs.withColumn("n_chars", length("text").cast("long")).select(
        *DOCUMENT_COLUMNS
    )


def identify_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Fit on the language labels, set ``lang`` to the prediction, and drop rejected documents.

    Texts that are null or contain no letters are always rejected. Duplicate rows get the same
    result.
    """
    identified = LanguageIdentifier.fit(docs).identify(docs).filter(~col("rejected"))
    return identified.withColumn("lang", col("lang_pred")).select(*DOCUMENT_COLUMNS)


def dedup_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines that also appear in a document with a lower id. Emptied rows are kept."""
    return _refresh_char_counts(drop_repeated_lines(docs))


def dedup_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row, with the lowest id, per near-duplicate group. Empty texts form one group."""
    deduplicated = drop_near_duplicates(
        docs, parameters.SHINGLE_WORDS, parameters.MAX_BIT_DISTANCE
    )
    return deduplicated.select(*DOCUMENT_COLUMNS)


def remove_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace credentials with a placeholder. All rows are kept, and null text becomes empty."""
    return _refresh_char_counts(redact_secrets(docs))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack every row into training sequences and return the segments with their token ids."""
    path = parameters.tokenizer_file(parameters.BYTE_PAIR_FILE)
    return pack_documents(
        docs, path, parameters.END_OF_DOCUMENT_ID, parameters.SEQUENCE_LENGTH
    )


STAGES = [
    ("language_id", identify_languages),
    ("line_dedup", dedup_lines),
    ("simhash_near_dedup", dedup_documents),
    ("secret_scan", remove_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the stages on the documents in ``sf_dir``, materializing each in the shared directory."""
    docs = read_documents(spark, sf_dir)
    for name, stage in STAGES:
        docs = materialize_table(stage(spark, docs, sf_dir), name)
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("folder", help="folder that holds documents.parquet")
    parser.add_argument("output", help="new folder for the Parquet table of sequences")
    args = parser.parse_args()
    segments = run(build_session(), args.folder)
    pad_token_id = parameters.END_OF_DOCUMENT_ID
    sequence_length = parameters.SEQUENCE_LENGTH
    assemble_sequences(segments, pad_token_id, sequence_length).write.parquet(
        args.output
    )


if __name__ == "__main__":
    main()
