"""Pipeline that turns raw documents into packed training sequences.

The stages filter toxic documents, remove near duplicates, remove passages that appear in an
earlier document, then tokenize and pack the remaining text. Each stage writes its output as
Parquet, which the next stage reads.

No stage truncates text, and null text is treated as empty. Rows with a null ``doc_id`` are
dropped, and duplicate IDs are resolved by keeping the maximum text value. All but the last stage
preserve the input columns, regardless of their names. Empty input produces empty output.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import char_length, col, size, struct, when

from tillcast.cli import main
from tillcast.llm.corpus import deduplicate_by_id
from tillcast.llm.jobs import build_packing_report, read_input, build_toxicity_report
from tillcast.llm.near_duplicates import near_duplicate_classes
from tillcast.llm.repeated_spans import remove_repeats
from tillcast.settings import eager_shuffle_cleanup
from tillcast.sources.files import (
    exists,
    materialize,
    overwrite_table,
    short_lived_tables,
    work_folder,
)


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with a toxicity probability above 0.5, based on the ``labels`` table."""
    docs = deduplicate_by_id(docs)
    scored_df = build_toxicity_report(docs, read_input(spark, sf_dir, "labels"))
    return _exclude_rejected(docs, scored_df.filter("predicted = 1"))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest ID in each near-duplicate cluster."""
    return _exclude_rejected(
        deduplicate_by_id(docs), near_duplicate_classes(docs).filter("NOT kept")
    )


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove spans of 50 bytes or more found in an earlier document, and update ``n_chars``.

    Documents that become empty are dropped; those without repeated spans are left unchanged.
    """
    deduplicated_df = remove_repeats(
        docs.select("doc_id", "text", struct("*").alias("row"))
    )
    is_unchanged = size("spans") == 0
    updates = {"text": col("kept_text"), "n_chars": char_length("kept_text")}

    def build_output_column(name: str, dtype: str) -> Column:
        old = col("row")[name]
        new = (
            when(is_unchanged, old).otherwise(updates[name].cast(dtype))
            if name in updates
            else old
        )
        return new.alias(name)

    retained_df = deduplicated_df.filter(is_unchanged | (col("kept_text") != ""))
    return retained_df.select(
        *(build_output_column(name, dtype) for name, dtype in docs.dtypes)
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize the documents and assign each chunk a position in a 1,024-token sequence."""
    return build_packing_report(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("minhash_near_dedup", drop_near_duplicates),
    ("suffix_array_dedup", cut_repeated_passages),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, *, work_dir: str | None = None) -> DataFrame:
    """Run all stages on the ``documents`` table and return the packed chunks.

    Each stage writes to a subdirectory of ``work_dir`` named after it. Rerunning with the same
    directory resumes after the last completed stage.
    """
    work_dir = work_folder(spark, work_dir, "corpus_pipeline")
    docs = read_input(spark, sf_dir, "documents")
    for name, stage in STAGES:
        path = f"{work_dir}/{name}"
        if not exists(spark, f"{path}/_SUCCESS"):
            with short_lived_tables(spark), eager_shuffle_cleanup(spark):
                overwrite_table(stage(spark, docs, sf_dir), path)
        docs = spark.read.parquet(path)
    return docs


def _exclude_rejected(docs: DataFrame, rejected_df: DataFrame) -> DataFrame:
    """Anti-join on the rejected IDs, materialized so Spark can decide whether to broadcast them."""
    rejected_ids = materialize(rejected_df.select("doc_id"))
    return docs.join(
        rejected_ids, docs["doc_id"] == rejected_ids["doc_id"], "left_anti"
    )


if __name__ == "__main__":
    main(jobs={"run": run})
