"""Queries that run each operator with default settings on a directory of ``documents``, ``labels`` and ``pages``.

When an operator outputs corpus-sized text or token IDs, its query returns their digests instead.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ratingflow.llm import packing, pii, quality_classifier, toxicity
from ratingflow.llm.exact_dedup import find_exact_duplicates
from ratingflow.llm.html_extraction import extract_main_text
from ratingflow.llm.jaccard_join import jaccard_join
from ratingflow.llm.quality_rules import classify_by_rules
from ratingflow.llm.sharding import assign_shards
from ratingflow.llm.tokenization import ID_TYPE, round_trip
from ratingflow.llm.vocabulary import load_vocabulary

N_SHARDS = 24
# PII kinds that get their own count column.
COUNTED_PII_KINDS = ("email", "ip", "card", "phone")

EXACT_COPIES_SQL = """
    WITH texts AS (
        SELECT doc_id,
            translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS text
        FROM documents
    )
    SELECT doc_id, max(doc_id) OVER copies AS keep_id, count(*) OVER copies AS group_size,
        doc_id = max(doc_id) OVER copies AS kept, sha256(text) AS text_sha256
    FROM texts WINDOW copies AS (PARTITION BY text)"""


def read_corpus_table(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet`` without enforcing a schema."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's per-category toxicity probabilities and whether it is rejected as toxic."""
    docs = read_corpus_table(spark, data_dir)
    chain = toxicity.fit_chain(docs, read_corpus_table(spark, data_dir, "labels"))
    return toxicity.score_toxicity(docs, chain).select(
        "doc_id", "toxic", *(f"p_{name}" for name in chain.links)
    )


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's exact-duplicate group size and the ID to keep, ignoring ASCII case."""
    dedup_df = find_exact_duplicates(spark, f"{data_dir}/documents.parquet")
    return dedup_df.select(
        "doc_id",
        "keep_id",
        "group_size",
        "kept",
        F.lower(F.hex("digest")).alias("text_sha256"),
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main content of each web page as plain text."""
    texts = extract_main_text(read_corpus_table(spark, data_dir, "pages"))
    return texts.withColumn("n_chars", F.length("text").cast("long"))


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster and edge count (five-word shingles, Jaccard threshold 0.8)."""
    return jaccard_join(read_corpus_table(spark, data_dir)).drop("text_hash")


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII spans, with counts and a digest of the spans in ``COUNTED_PII_KINDS``."""

    def serialize_spans(spans: Column) -> Column:
        return F.array_join(
            F.transform(
                spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span.kind.isin(*kinds))

    return pii.find_pii(read_corpus_table(spark, data_dir)).select(
        "doc_id",
        *(
            F.size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in COUNTED_PII_KINDS
        ),
        F.sha2(serialize_spans(filter_by_kind(*COUNTED_PII_KINDS)), 256).alias(
            "base_sha256"
        ),
        serialize_spans(F.col("spans")).alias("spans"),
    )


def quality_by_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's word and repetition counts, ``kept`` flag and matching learned rule."""
    classified_df = classify_by_rules(
        read_corpus_table(spark, data_dir), read_corpus_table(spark, data_dir, "labels")
    )
    count_cols = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    return classified_df.select("doc_id", *count_cols, "base_failed", "kept", "rule")


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality score, learned from heuristics without labels, and its ``kept`` flag."""
    docs = read_corpus_table(spark, data_dir)
    return quality_classifier.score_quality(
        docs, quality_classifier.fit_quality_scorer(docs)
    ).drop("text_hash")


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count, with digests of its token IDs and decoded text."""
    return round_trip(read_corpus_table(spark, data_dir), load_vocabulary()).select(
        "doc_id",
        (F.octet_length("ids") / ID_TYPE.itemsize).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("text", 256).alias("decoded_sha256"),
    )


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents to 24 shards. The strategy (``law``) balances bytes, so no 25-shard layout is guaranteed."""
    strategy = F.lit("bytes").alias("law")
    grown_shard = F.lit(None).cast("int").alias("grown_shard")
    sharded_df = assign_shards(read_corpus_table(spark, data_dir), n_shards=N_SHARDS)
    return sharded_df.select(
        "doc_id", "size", "text_crc32", strategy, "shard", "slot", grown_shard
    )


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position of each document chunk after packing into 1,024-token sequences."""
    return build_packing_plan(read_corpus_table(spark, data_dir))


def build_packing_plan(docs: DataFrame) -> DataFrame:
    """Split ``docs`` into chunks and pack them into sequences, replacing the token IDs with a checksum."""
    chunks = packing.split_into_pieces(docs, load_vocabulary())
    return packing.pack_pieces(
        chunks.withColumn("ids_crc32", F.crc32("ids")).drop("ids")
    )
