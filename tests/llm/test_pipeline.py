"""Tests for end-to-end pipeline execution and job outputs on sample data."""

import hashlib
import zlib
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest
from sentencepiece import SentencePieceProcessor

import corpus_pipeline
from tests.helpers import add_table_file
from tests.llm.made_up import collect_by_id, documents, replace_random_words, prose
from tests.llm.test_repeated_spans import brute_force_repeated_spans
from tests.llm.test_tokens import PIECE_FILE, get_reference_token_ids
from tests.llm.test_toxicity import abusive
from tillcast.cli import build_parser, get_job_options
from tillcast.llm import jobs
from tillcast.schemas import Table

DOCUMENTS = Table(
    "documents", "doc_id bigint, text string, lang string, n_chars bigint"
)
LABELS = Table("labels", "doc_id bigint, toxic int")


@pytest.fixture(scope="module")
def sample_texts(sample_dir) -> dict[int, str]:
    columns = pq.read_table(f"{sample_dir}/documents.parquet").to_pydict()
    return dict(zip(columns["doc_id"], columns["text"]))


def test_pipeline_applies_all_stages_and_resumes_on_rerun(
    spark, tmp_path, work_dir, monkeypatch
):
    texts = {n: (abusive if n % 7 == 0 else prose)(n, 200) for n in range(1, 250)}
    texts |= {300: texts[1], 302: replace_random_words(texts[2], 2, 0), 303: None}
    texts |= {304: f"¡{texts[3][:400]}¿{prose(304, 200)}", 305: texts[4][:400]}
    rows = [
        {"doc_id": n, "text": text, "n_chars": len(text or "")}
        for n, text in texts.items()
    ]
    add_table_file(
        tmp_path, LABELS, [{"doc_id": n, "toxic": int(n % 7 == 0)} for n in range(200)]
    )

    packed_df = corpus_pipeline.run(
        spark, add_table_file(tmp_path, DOCUMENTS, rows), work_dir=work_dir
    )

    non_toxic = {n: text for n, text in texts.items() if n % 7}
    deduplicated = {n: text for n, text in non_toxic.items() if n not in (300, 302)}
    trimmed = {n: text for n, text in deduplicated.items() if n != 305} | {
        304: f"¡¿{prose(304, 200)}"
    }
    for (name, _), expected in zip(
        corpus_pipeline.STAGES, (non_toxic, deduplicated, trimmed)
    ):
        stage_df = spark.read.parquet(f"{work_dir}/{name}")
        assert stage_df.dtypes == spark.createDataFrame([], DOCUMENTS.schema).dtypes
        assert collect_by_id(stage_df, "text") == expected
        assert collect_by_id(stage_df, "n_chars") == {
            n: len(text or "") for n, text in expected.items()
        }
    token_counts = collect_by_id(
        packed_df.groupBy("doc_id").sum("length"), "sum(length)"
    )
    assert token_counts == {
        n: len(ids) + 1 for n, ids in get_reference_token_ids(trimmed).items()
    }

    Path(work_dir, "best_fit_packing/_SUCCESS").unlink()
    completed_stages = [(name, None) for name, _ in corpus_pipeline.STAGES[:3]]
    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [*completed_stages, corpus_pipeline.STAGES[3]]
    )
    resumed_df = corpus_pipeline.run(spark, str(tmp_path), work_dir=work_dir)
    assert (
        collect_by_id(resumed_df.groupBy("doc_id").sum("length"), "sum(length)")
        == token_counts
    )


def test_empty_corpus_produces_empty_output(spark, tmp_path):
    add_table_file(tmp_path, LABELS, [])
    assert corpus_pipeline.run(spark, add_table_file(tmp_path, DOCUMENTS, [])).isEmpty()


@pytest.mark.parametrize("stage", [stage for _, stage in corpus_pipeline.STAGES])
def test_stages_handle_edge_case_rows_and_conflicting_columns(spark, tmp_path, stage):
    long_text = prose(1, 50_000)
    docs_df = documents(
        spark,
        [(None, "x"), (1, None), (2, "a"), (2, "b"), (3, long_text), (3, long_text)],
    )
    result_df = stage(
        spark, docs_df, add_table_file(tmp_path, LABELS, [{"doc_id": 1}, {"toxic": 1}])
    )
    if stage is corpus_pipeline.pack_sequences:
        assert set(collect_by_id(result_df.where("piece = 0"), "length")) == {1, 2, 3}
    else:
        assert result_df.dtypes == docs_df.dtypes
        assert collect_by_id(result_df, "text", "spans") == {
            doc_id: (text, "clash")
            for doc_id, text in {1: None, 2: "b", 3: long_text}.items()
        }


def test_repeats_report_matches_brute_force(spark, sample_dir, sample_texts):
    report_df = jobs.measure_repeats(spark, sample_dir)
    actual = collect_by_id(report_df, "n_bytes", "n_removed", "n_spans", "kept_sha256")
    for doc_id, (spans, kept_bytes, _) in brute_force_repeated_spans(
        sample_texts, 50
    ).items():
        size = len(sample_texts[doc_id].encode())
        assert actual[doc_id] == (
            size,
            size - len(kept_bytes),
            len(spans),
            hashlib.sha256(kept_bytes).hexdigest(),
        )


def test_stored_id_checksums_match_reference_tokenizer(spark, sample_dir, sample_texts):
    expected = get_reference_token_ids(sample_texts)
    assert collect_by_id(jobs.store_token_ids(spark, sample_dir), "ids_crc32") == {
        doc_id: zlib.crc32(np.array([*ids, 2], "<u4"))
        for doc_id, ids in expected.items()
    }


def test_packed_piece_checksums_match_reference_tokenizer(
    spark, sample_dir, sample_texts
):
    expected = get_reference_token_ids(sample_texts)
    for row in jobs.pack_documents(spark, sample_dir).collect():
        ids = [*expected[row.doc_id], 2][row.start : row.start + row.length]
        assert row.ids_crc32 == zlib.crc32(np.array(ids, "<u4"))


def test_round_trip_digests_match_sentencepiece(spark, sample_dir, sample_texts):
    tokenizer = SentencePieceProcessor(
        model_file=PIECE_FILE, add_bos=True, add_eos=True
    )
    report_df = jobs.round_trip_pieces(spark, sample_dir)
    actual = collect_by_id(report_df, "n_tokens", "ids_sha256", "decoded_sha256")
    for doc_id, text in sample_texts.items():
        ids = tokenizer.encode(text)
        payloads = (np.array(ids, "<u4"), (tokenizer.decode(ids) or "").encode())
        assert actual[doc_id] == (
            len(ids),
            *(hashlib.sha256(payload).hexdigest() for payload in payloads),
        )


def test_cli_parses_job_options():
    argv = ["find_near_duplicates", "data", "--threshold", "0.9"]
    args = vars(build_parser(jobs.JOBS).parse_args(argv))
    assert get_job_options(jobs.find_near_duplicates, args)["settings"].threshold == 0.9


def test_toxicity_predictions_generalize_to_held_out_labels(spark, sample_dir):
    data_dir = str(Path(sample_dir).with_name("sf0.1"))
    scored_df = jobs.rate_toxicity(spark, data_dir).where("held_out")
    holdout = scored_df.join(
        jobs.read_input(spark, data_dir, "labels"), "doc_id"
    ).toPandas()
    assert all(zlib.crc32(str(doc_id).encode()) % 5 == 0 for doc_id in holdout.doc_id)
    assert holdout.predicted[holdout.toxic == 1].mean() > 0.9
    assert holdout.predicted[holdout.toxic == 0].mean() < 0.01
