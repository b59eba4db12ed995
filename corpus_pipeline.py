"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage. All
but the last preserve the input schema and update ``n_chars`` when they modify the text. Nulls in
any column and extra columns pass through, and empty input produces empty output.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tapeworks.llm import jaccard, jobs, repeats, secret_scan, toxicity
from tapeworks.llm.columns import wrap_row
from tapeworks.llm.tables import read_corpus_table, working_tables
from tapeworks.sources.folders import materialize


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents flagged by a model trained on the confirmed toxicity labels in ``sf_dir``.

    The labels refer to the documents in ``sf_dir``, so the model is trained on those, and ``docs``
    may be a different dataset. If there are no confirmed toxic examples, nothing is dropped.
    """
    model = jobs.train_toxicity_model(
        spark, read_corpus_table(spark, sf_dir, "documents"), sf_dir
    )
    return toxicity.drop_toxic(docs, model) if model.markers else docs


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document of each cluster linked at 0.8 Jaccard similarity on 5-word shingles.

    Duplicate rows are reduced to one. Texts with no words never match and are retained.
    """
    return jaccard.drop_near_duplicates(docs, words=5, threshold=0.8)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove repeat occurrences of passages of at least 100 bytes.

    Documents left empty are dropped; those that were already null or empty pass through.
    """
    repeats_df = repeats.find_repeats(_wrap_text_rows(docs), length=100)
    spans = F.col("repeats")
    is_full_repeat = F.exists(
        spans, lambda span: span.end - span.start == F.octet_length("text")
    )
    deduped_text = repeats.remaining_text(F.col("text"), spans)
    return _unwrap_text_rows(
        repeats_df.filter(~is_full_repeat).withColumn("text", deduped_text),
        F.size(spans) > 0,
    )


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact passwords, keys and random tokens without dropping any documents."""
    redacted_df = secret_scan.redact_secrets(
        secret_scan.find_secrets(_wrap_text_rows(docs))
    )
    return _unwrap_text_rows(redacted_df, F.size("secrets") > 0)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into 4,096-token sequences and report the placement of each chunk."""
    return jobs.packing_report(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("repeated_passages", cut_repeated_passages),
    ("secrets", redact_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing intermediate results as Parquet."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    *cleaning_stages, (_, last_stage) = STAGES
    with working_tables(spark) as store:
        for _, stage in cleaning_stages:
            docs = store(stage(spark, docs, sf_dir))
        return materialize(last_stage(spark, docs, sf_dir))


def _wrap_text_rows(docs: DataFrame) -> DataFrame:
    """Expose ``doc_id`` and ``text`` to an operator, preserving the original row in a struct.

    To avoid shuffling the text twice, the struct stores only a null flag in its ``text`` field.
    """
    wrapped_df = wrap_row(docs, doc_id=F.col("doc_id"), text=F.col("text"))
    return wrapped_df.withColumn(
        "row", F.col("row").withField("text", F.isnull("text"))
    )


def _unwrap_text_rows(wrapped_df: DataFrame, is_changed: Column) -> DataFrame:
    """Restore the original columns after ``_wrap_text_rows``, using the updated text."""
    row = F.col("row")
    columns = {name: row[name] for name in wrapped_df.schema["row"].dataType.names}
    columns["text"] = F.when(~row.text, F.col("text"))
    if "n_chars" in columns:
        char_count = F.length("text").cast(
            wrapped_df.schema["row"].dataType["n_chars"].dataType
        )
        columns["n_chars"] = F.when(is_changed, char_count).otherwise(row.n_chars)
    return wrapped_df.select(*(column.alias(name) for name, column in columns.items()))
