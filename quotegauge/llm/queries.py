"""Table-level queries for each corpus operator. Long texts are returned as digests."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat_ws,
    crc32,
    lit,
    lower,
    lpad,
    octet_length,
    sha2,
    size,
    transform,
)

from quotegauge.llm import parameters
from quotegauge.llm.credentials import STRONG_RULES, find_secrets
from quotegauge.llm.impact_search import top_inner_products
from quotegauge.llm.language import LanguageIdentifier
from quotegauge.llm.multi_index import MultiIndex
from quotegauge.llm.packing import pack_documents
from quotegauge.llm.repeated_lines import drop_repeated_lines
from quotegauge.llm.repeated_passages import drop_repeated_passages
from quotegauge.llm.sentence_pieces import PieceTokenizer
from quotegauge.llm.simhash import near_duplicate_groups
from quotegauge.llm.tables import read_documents, read_table
from quotegauge.llm.toxicity import ToxicityModel


def _in_fold(fold: int, n_folds: int) -> Column:
    """Return whether a document is in the given holdout fold. False for a null id."""
    return (crc32(col("doc_id").cast("string")) % n_folds).eqNullSafe(fold)


def simhash_components(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the minimum id in its near-duplicate group."""
    docs = read_documents(spark, sf_dir)
    groups = near_duplicate_groups(
        docs, parameters.SHINGLE_WORDS, parameters.MAX_BIT_DISTANCE
    )
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def toxicity_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score each document's toxicity, holding a third of the labels out of training."""
    docs = read_documents(spark, sf_dir).select("doc_id", "text")
    held_out = _in_fold(1, 3)
    labels = read_table(spark, sf_dir, "labels").filter(~held_out)
    scored = ToxicityModel.fit(docs, labels).score(docs)
    predicted = (col("toxicity") >= parameters.TOXICITY_THRESHOLD).cast("int")
    return scored.select(
        "doc_id",
        held_out.alias("held_out"),
        col("toxicity").alias("score"),
        predicted.alias("predicted"),
    )


def language_predictions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict each document's language, holding a quarter of the documents out of training."""
    docs = read_documents(spark, sf_dir)
    held_out = _in_fold(2, 4)
    predictions = LanguageIdentifier.fit(docs.filter(~held_out)).identify(docs)
    return predictions.select(
        "doc_id",
        held_out.alias("held_out"),
        "lang_pred",
        col("lang_score").alias("score"),
        "rejected",
    )


KEPT_LINES_SQL = r"""
WITH texts AS (
    SELECT doc_id, string_split(coalesce(text, ''), chr(10)) AS parts FROM documents
), lines AS (
    SELECT doc_id, unnest(parts) AS line, generate_subscripts(parts, 1) AS position FROM texts
), keyed AS (
    SELECT *, translate(regexp_replace(line, '^[\x20\x09-\x0D]+|[\x20\x09-\x0D]+$', '', 'g'),
                        'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS key
    FROM lines
), judged AS (
    SELECT *, length(key) >= 10 AND doc_id > min(doc_id) OVER (PARTITION BY key) AS dropped
    FROM keyed
)
SELECT doc_id, count(*) AS n_lines, count(*) FILTER (dropped) AS n_dropped,
       sha256(coalesce(string_agg(line, chr(10) ORDER BY position) FILTER (NOT dropped), ''))
           AS kept_sha256
FROM judged GROUP BY doc_id
"""


def line_dedup(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Deduplicate lines and return each document's line counts and remaining-text digest."""
    deduplicated = drop_repeated_lines(read_documents(spark, sf_dir))
    digest = sha2("text", 256).alias("kept_sha256")
    return deduplicated.select("doc_id", "n_lines", "n_dropped", digest)


def secret_spans(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's credential spans, with counts and a digest of the strong matches."""

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        formatted = transform(
            spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return array_join(formatted, ",")

    strong_kinds = [rule.kind for rule in STRONG_RULES]
    return find_secrets(read_documents(spark, sf_dir)).select(
        "doc_id",
        *[
            size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in strong_kinds
        ],
        sha2(format_spans(filter_by_kind(*strong_kinds)), 256).alias("base_sha256"),
        format_spans(col("secrets")).alias("spans"),
    )


def nearest_neighbours(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Search an inverted multi-index for the 10 nearest neighbours of every 100th embedding."""
    vectors = read_table(spark, sf_dir, "embeddings")
    index = MultiIndex.build(vectors).tuned(k=10)
    return index.search(vectors.filter(col("vec_id") % 100 == 0), k=10)


BEST_INNER_PRODUCTS_SQL = """
WITH vectors AS (
    SELECT vec_id, [floor(64 * x::DOUBLE) FOR x IN embedding] AS weights FROM embeddings
    WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)
), scores AS (
    SELECT q.vec_id AS query_id, v.vec_id, list_dot_product(q.weights, v.weights)::BIGINT AS score
    FROM vectors q JOIN vectors v ON q.vec_id <> v.vec_id WHERE q.vec_id % 20 = 0
)
SELECT query_id,
       (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::INT AS rank,
       vec_id, score
FROM scores QUALIFY rank <= 20
"""


def best_inner_products(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the top 20 matches by quantised inner product for every 20th embedding."""
    vectors = read_table(spark, sf_dir, "embeddings")
    return top_inner_products(
        vectors, vectors.filter(col("vec_id") % 20 == 0), k=20, scale=64
    )


def passage_dedup(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Deduplicate passages and return each document's removal counts and remaining-text digest."""
    n_bytes = coalesce(octet_length("text"), lit(0)).cast("long")
    return drop_repeated_passages(read_documents(spark, sf_dir), length=50).select(
        "doc_id",
        n_bytes.alias("n_bytes"),
        (n_bytes - octet_length("kept")).alias("n_removed"),
        size("removed").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def sentence_piece_ids(
    spark: SparkSession, sf_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's SentencePiece ids and whether they decode to the original text."""
    path = parameters.tokenizer_file(parameters.SENTENCE_PIECE_FILE, tokenizer_dir)
    encoded = PieceTokenizer.from_file(path).round_trip(read_documents(spark, sf_dir))
    return encoded.select(
        "doc_id",
        "ids",
        size("ids").cast("long").alias("n_tokens"),
        sha2("decoded", 256).alias("decoded_sha256"),
        (col("decoded") == coalesce("text", lit(""))).alias("round_trip"),
    )


def packed_pieces(
    spark: SparkSession, sf_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document piece's position in the training sequences and token id checksum."""
    pieces = pack_documents(
        read_documents(spark, sf_dir),
        parameters.tokenizer_file(parameters.BYTE_PAIR_FILE, tokenizer_dir),
        parameters.END_OF_DOCUMENT_ID,
        parameters.SEQUENCE_LENGTH,
    )
    checksum = crc32("ids").alias("ids_crc32")
    position_cols = ("sequence_id", "offset")
    return pieces.select(
        "doc_id", "start", "length", checksum, "doc_tokens", *position_cols
    )
