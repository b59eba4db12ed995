"""Jobs that run each operator on a whole table in a data directory and return a summary report.

The reports contain counts and digests for comparing runs. Call the operators directly to get the
texts, ids and spans themselves.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tapeworks.llm import (
    bpe,
    html_text,
    jaccard,
    near_vectors,
    packing,
    repeats,
    secret_scan,
    sharding,
    toxicity,
)
from tapeworks.llm.columns import text_or_empty
from tapeworks.llm.tables import read_corpus_table
from tapeworks.llm.workers import tokenizer_path

SHARDS = 8
SEQUENCE_TOKENS = 4096
END_OF_DOCUMENT = 2
MAX_CONFIRMED_TOXIC = 4000
PACKING_TOKENIZER = "word_bpe_49k.json"
BYTE_TOKENIZER = "byte_bpe_50k.json"


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document a slot in one of eight shards of roughly equal byte size.

    A document's size is its UTF-8 length plus one, and identical texts are adjacent. The shards are
    balanced by bytes and aren't designed to grow, so ``grown_shard`` is null.
    """
    doc_sizes = _read_documents(spark, data_dir).select(
        "doc_id",
        (F.octet_length(text_or_empty()) + 1).cast("long").alias("size"),
        F.crc32(text_or_empty().cast("binary")).alias("text_crc32"),
        F.xxhash64(text_or_empty()).alias("text_hash"),
    )
    assignments = sharding.assign_shards(
        doc_sizes,
        SHARDS,
        size=F.col("size"),
        group=F.col("text_hash"),
        tie=F.col("doc_id"),
    )
    return assignments.selectExpr(
        *("doc_id", "size", "text_crc32"),
        *("'bytes' AS law", "shard", "slot", "int(NULL) AS grown_shard"),
    )


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Report the position of each document chunk in cost-balanced sequences of 4,096 tokens."""
    return packing_report(_read_documents(spark, data_dir), tokenizer_dir)


def packing_report(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Build the ``packed_pieces`` report for ``docs``, replacing token ids with their checksum."""
    chunks = packing.pack_documents(
        docs,
        tokenizer_path(PACKING_TOKENIZER, tokenizer_dir),
        capacity=SEQUENCE_TOKENS,
        end_id=END_OF_DOCUMENT,
    )
    return chunks.withColumn("ids", F.crc32("ids")).withColumnRenamed(
        "ids", "ids_crc32"
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's toxicity score, its predicted label and whether it was held out."""
    docs = _read_documents(spark, data_dir)
    return toxicity.score_toxicity(
        docs, train_toxicity_model(spark, docs, data_dir)
    ).select(
        "doc_id",
        _is_held_out().alias("held_out"),
        F.col("toxicity").alias("score"),
        (F.col("toxicity") >= 0.5).cast("int").alias("predicted"),
    )


def train_toxicity_model(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> toxicity.ToxicityModel:
    """Train a positive-unlabelled toxicity model on ``docs``.

    Documents marked toxic in ``labels`` are the positives, and all training documents form the
    unlabelled set. Non-toxic labels are used only to estimate the class prior. A fifth of the ids
    is held out for evaluation, excluding both their labels and their texts.
    """
    labels = read_corpus_table(spark, data_dir, "labels").filter(~_is_held_out())
    doc_labels = labels.groupBy("doc_id").agg(
        F.max(F.col("toxic").cast("int") == 1).alias("toxic")
    )
    prior = doc_labels.agg(F.avg(F.col("toxic").cast("int"))).first()[0] or 0.0
    train_docs = docs.select("doc_id", "text").filter(~_is_held_out())
    # Limit the ids to the number the model would use anyway, to bound the broadcast size.
    toxic_ids = (
        doc_labels.filter("toxic")
        .orderBy(F.xxhash64("doc_id"))
        .limit(MAX_CONFIRMED_TOXIC)
    )
    positives = train_docs.join(F.broadcast(toxic_ids), "doc_id", "left_semi")
    return toxicity.fit_toxicity(
        positives, train_docs, prior, max_confirmed=MAX_CONFIRMED_TOXIC
    )


def shingle_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents by the Jaccard similarity of 4-word shingles, with a threshold of 0.85."""
    return jaccard.similarity_classes(
        _read_documents(spark, data_dir), words=4, threshold=0.85
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's main text, without menus, adverts, comments and other boilerplate."""
    extracted = html_text.extract_main_text(read_corpus_table(spark, data_dir, "pages"))
    return extracted.selectExpr(
        "page_id", "url", "text", "bigint(length(text)) AS n_chars"
    )


def embedding_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each embedding's matches and cluster at a cosine threshold of 0.9, ignoring labels."""
    embeddings = read_corpus_table(spark, data_dir, "embeddings")
    return near_vectors.find_near_duplicate_vectors(embeddings, threshold=0.9)


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's bytes in previously seen 100-byte substrings, and hash the rest."""
    spans = F.col("repeats")
    n_removed = F.aggregate(
        spans, F.lit(0), lambda total, span: total + span.end - span.start
    )
    return repeats.find_repeats(_read_documents(spark, data_dir), length=100).select(
        "doc_id",
        F.octet_length(text_or_empty()).cast("long").alias("n_bytes"),
        n_removed.cast("long").alias("n_removed"),
        F.size(spans).cast("long").alias("n_spans"),
        F.sha2(repeats.remaining_bytes(F.col("text"), spans), 256).alias("kept_sha256"),
    )


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the secrets in each document, formatted as ``kind:start:end``.

    The counts and ``base_sha256`` cover full matches of the three patterns, so an assignment span
    starts at the variable name. ``spans`` also includes tokens flagged by the randomness tests.
    """

    def format_spans(spans: Column) -> Column:
        entries = F.transform(
            spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
        )
        return F.array_join(entries, ",")

    def count_spans(kind: str) -> Column:
        matching_spans = F.filter("secrets", lambda span: span.kind == kind)
        return F.size(matching_spans).cast("long").alias(f"n_{kind}")

    pattern_spans = F.filter("secrets", lambda span: span.kind != "random")
    return secret_scan.find_secrets(
        _read_documents(spark, data_dir), whole_assignments=True
    ).select(
        "doc_id",
        *map(count_spans, ("assign", "access", "hex")),
        F.sha2(format_spans(pattern_spans), 256).alias("base_sha256"),
        format_spans(F.col("secrets")).alias("spans"),
    )


def bpe_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode each document with byte-level BPE, and report digests of both results."""
    tokenizer = tokenizer_path(BYTE_TOKENIZER, tokenizer_dir)
    return bpe.encode_and_decode(_read_documents(spark, data_dir), tokenizer).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_corpus_table(spark, data_dir, "documents")


def _is_held_out() -> Column:
    """Return true for the fifth of ids in the holdout set. Null ids are never held out."""
    return (F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5).eqNullSafe(0)
