"""Job entry points for the corpus operators, each taking a SparkSession and a data directory.

The jobs summarize a corpus with counts and checksums. The underlying operators return the
actual texts, spans and token ids.
"""

import os
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, expr, octet_length, sha2, size

from tillcast.llm.corpus import repartition_small_input, select_doc_texts, sanitize_text
from tillcast.llm.embedding_duplicates import GraphSettings, embedding_components
from tillcast.llm.fingerprints import Fingerprinter, fingerprint_documents
from tillcast.llm.near_duplicates import MinHashSettings, near_duplicate_classes
from tillcast.llm.packing import chunk_documents, pack_pieces
from tillcast.llm.repeated_spans import remove_repeats
from tillcast.llm.sentence_pieces import decode_pieces, encode_pieces
from tillcast.llm.token_counts import count_tokens
from tillcast.llm.token_store import TokenStore
from tillcast.llm.toxicity import ToxicitySettings, score_toxicity
from tillcast.llm.url_filter import UrlRule, filter_urls
from tillcast.sources.files import work_folder

BYTE_BPE_FILE = "byte_bpe_50k.json"
PIECE_BPE_FILE = "piece_bpe_32k.model"

# Default allow and block rules for hosts and paths.
URL_RULES = (
    "allow org/",
    "block example.org/es/",
    "block example.org/en/1",
    "allow com/fr/",
    "block com/de/",
)


def read_input(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def resolve_tokenizer_path(name: str) -> str:
    """Resolve a relative path against ``$TOKENIZER_DIR``; return an absolute path unchanged."""
    return os.path.join(os.environ.get("TOKENIZER_DIR", ""), name)


def judge_urls(
    spark: SparkSession, data_dir: str, *, rules: Sequence[str] = URL_RULES
) -> DataFrame:
    """Allow or block each page's URL, by a matching rule or by similarity to rule-labeled URLs."""
    return filter_urls(
        read_input(spark, data_dir, "pages"), [UrlRule.parse(r) for r in rules]
    )


def rate_toxicity(
    spark: SparkSession,
    data_dir: str,
    *,
    settings: ToxicitySettings = ToxicitySettings(),
) -> DataFrame:
    """Score every document for toxicity, with a fifth of the labels held out for testing."""
    docs, labels = (
        read_input(spark, data_dir, name) for name in ("documents", "labels")
    )
    return build_toxicity_report(docs, labels, settings)


def build_toxicity_report(
    docs: DataFrame, labels: DataFrame, settings: ToxicitySettings = ToxicitySettings()
) -> DataFrame:
    """Return scores and predictions from a model trained without the ``held_out`` labels."""
    return score_toxicity(docs, labels.filter(~_is_held_out()), settings).select(
        "doc_id",
        _is_held_out().alias("held_out"),
        "score",
        (col("score") >= 0.5).cast("int").alias("predicted"),
        "evidence",
    )


def _is_held_out() -> Column:
    return crc32(col("doc_id").cast("string")) % 5 == 0


def find_near_duplicates(
    spark: SparkSession, data_dir: str, *, settings: MinHashSettings = MinHashSettings()
) -> DataFrame:
    """Assign each document to a cluster of near duplicates."""
    return near_duplicate_classes(read_input(spark, data_dir, "documents"), settings)


def find_embedding_duplicates(
    spark: SparkSession, data_dir: str, *, settings: GraphSettings = GraphSettings()
) -> DataFrame:
    """Link near-identical embeddings and select one representative per connected component."""
    return embedding_components(read_input(spark, data_dir, "embeddings"), settings)


def fingerprint_corpus(
    spark: SparkSession, data_dir: str, *, method: Fingerprinter = Fingerprinter()
) -> DataFrame:
    """Compute a compact fingerprint of each document for similarity estimation."""
    docs = repartition_small_input(
        select_doc_texts(read_input(spark, data_dir, "documents"))
    )
    return fingerprint_documents(docs, method).drop("text")


def measure_repeats(
    spark: SparkSession, data_dir: str, *, window: int = 50
) -> DataFrame:
    """Remove spans that occur in earlier documents and report removal statistics per document."""
    docs = read_input(spark, data_dir, "documents").select("doc_id", "text")
    return remove_repeats(docs, window).select(
        "doc_id",
        octet_length(sanitize_text()).cast("long").alias("n_bytes"),
        expr("aggregate(spans, 0L, (n, span) -> n + span.end - span.start)").alias(
            "n_removed"
        ),
        size("spans").cast("long").alias("n_spans"),
        sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def pack_documents(
    spark: SparkSession,
    data_dir: str,
    *,
    tokenizer: str = BYTE_BPE_FILE,
    capacity: int = 1024,
) -> DataFrame:
    """Bin-pack all documents into sequences and report each piece's position and checksum."""
    docs = read_input(spark, data_dir, "documents")
    return build_packing_report(docs, tokenizer, capacity)


def build_packing_report(
    docs: DataFrame, tokenizer: str = BYTE_BPE_FILE, capacity: int = 1024
) -> DataFrame:
    """Return the packed pieces with their token ids replaced by a checksum."""
    pieces = chunk_documents(docs, resolve_tokenizer_path(tokenizer), capacity)
    return pack_pieces(
        pieces.withColumn("ids_crc32", crc32("ids")).drop("ids"), capacity
    )


def store_token_ids(
    spark: SparkSession,
    data_dir: str,
    *,
    tokenizer: str = BYTE_BPE_FILE,
    target: str | None = None,
) -> DataFrame:
    """Write token ids to a token store, read them back, and return a checksum per document."""
    store = TokenStore(spark, work_folder(spark, target, "token_store"))
    store.write(
        read_input(spark, data_dir, "documents"), resolve_tokenizer_path(tokenizer)
    )
    return store.documents().withColumn("ids_crc32", crc32("ids")).drop("ids")


def round_trip_pieces(
    spark: SparkSession, data_dir: str, *, model: str = PIECE_BPE_FILE
) -> DataFrame:
    """Encode and decode each document with SentencePiece, and return digests of both results."""
    path = resolve_tokenizer_path(model)
    decoded = decode_pieces(
        encode_pieces(read_input(spark, data_dir, "documents"), path), path
    )
    return decoded.select(
        "doc_id",
        expr("octet_length(ids) div 4").alias("n_tokens"),
        sha2("ids", 256).alias("ids_sha256"),
        sha2("text", 256).alias("decoded_sha256"),
    )


def count_document_tokens(
    spark: SparkSession,
    data_dir: str,
    *,
    tokenizer: str = BYTE_BPE_FILE,
    limit: int = 1024,
) -> DataFrame:
    """Count every document's bytes and tokens, and flag those over a model's context length."""
    return count_tokens(
        read_input(spark, data_dir, "documents"),
        resolve_tokenizer_path(tokenizer),
        limit,
    )


JOBS = {
    job.__name__: job
    for job in (
        judge_urls,
        rate_toxicity,
        find_near_duplicates,
        find_embedding_duplicates,
        fingerprint_corpus,
        measure_repeats,
        pack_documents,
        store_token_ids,
        round_trip_pieces,
        count_document_tokens,
    )
}
