"""End-to-end pipeline tests on synthetic documents with injected toxicity, duplicates and PII."""

from __future__ import annotations

import random
from collections import Counter
from itertools import cycle

import pytest

import corpus_pipeline
from holdfast.llm.queries import read_table
from holdfast.sources.scratch import materialize
from tests.llm.corpus import make_df, random_words, with_clashing_columns

CORPUS_SCHEMA = "doc_id long, text string, source string, n_chars long"
TOXIC = range(300, 360)
COPIES = (400, 401)
PERSONAL = 500


def write_corpus(
    spark, corpus_dir: str, rows: list[tuple], labels: list[tuple]
) -> None:
    with_clashing_columns(make_df(spark, rows, CORPUS_SCHEMA)).write.parquet(
        f"{corpus_dir}/documents.parquet"
    )
    make_df(spark, labels, "doc_id long, toxic int").write.parquet(
        f"{corpus_dir}/labels.parquet"
    )


@pytest.fixture(scope="module")
def after(spark, tmp_path_factory) -> dict[str, list]:
    """Return the input rows and each stage's output rows, keyed by stage name."""
    rng = random.Random(0)
    corpus_dir = str(tmp_path_factory.mktemp("corpus"))
    texts = [
        (doc_id, " ".join(random_words(rng, 400, 900) + ["fnord"] * (doc_id in TOXIC)))
        for doc_id in range(360)
    ]
    texts += [
        (400, texts[0][1]),
        (401, f"{texts[1][1]} more"),
        texts[2],
        (PERSONAL, "mail a@example.org now"),
    ]
    texts += [(600, None), (601, ""), (None, "no id")]
    sources = cycle(["a", "b", None])
    rows = [
        (doc_id, text, next(sources), None if text is None else len(text))
        for doc_id, text in texts
    ]
    # The long text has the same word count as the others and its source is fully sampled, so it reaches packing.
    long_text = " ".join("-".join(random_words(rng, 50)) for _ in range(400))
    rows.append((602, long_text, "a", len(long_text)))
    write_corpus(
        spark,
        corpus_dir,
        rows,
        [(doc_id, int(doc_id in TOXIC)) for doc_id in range(340)],
    )

    docs = read_table(spark, corpus_dir, "documents")
    rows_by_stage = {"input": docs.collect()}
    for name, stage in corpus_pipeline.STAGES:
        assert docs.dtypes == read_table(spark, corpus_dir, "documents").dtypes
        docs = materialize(stage(spark, docs, corpus_dir), name)
        rows_by_stage[name] = docs.collect()
    return rows_by_stage


def removed_doc_ids(input_rows: list, output_rows: list) -> list:
    return sorted(
        row.doc_id for row in (Counter(input_rows) - Counter(output_rows)).elements()
    )


def test_toxicity_filter_removes_only_toxic_documents(after):
    assert removed_doc_ids(after["input"], after["toxicity"]) == list(TOXIC)


def test_deduplication_keeps_one_document_per_group(after):
    assert removed_doc_ids(after["toxicity"], after["near_duplicates"]) == [2, *COPIES]


def test_redaction_changes_only_pii(after):
    assert removed_doc_ids(after["near_duplicates"], after["personal_data"]) == [
        PERSONAL
    ]
    redacted = [
        (row.text, row.n_chars)
        for row in after["personal_data"]
        if row.doc_id == PERSONAL
    ]
    assert redacted == [("mail [EMAIL] now", 16)]


def test_mixing_respects_source_weights(after):
    def count_words(rows: list, source: str) -> int:
        return sum(
            len((row.text or "").split())
            for row in rows
            if source in (row.source, "all")
        )

    assert set(after["mixing"]) <= set(after["personal_data"])
    eighth = count_words(after["personal_data"], "all") / 8
    assert [count_words(after["mixing"], name) for name in "ab"] == pytest.approx(
        [5 * eighth, 2 * eighth], abs=250
    )


def test_packing_includes_every_mixed_row(after):
    first_piece_counts = Counter(
        row.doc_id for row in after["packing"] if row.piece == 0
    )
    assert first_piece_counts == Counter(row.doc_id for row in after["mixing"])
    assert max(row.offset + row.length for row in after["packing"]) == 2048


def test_empty_corpus_returns_no_rows(spark, tmp_path):
    write_corpus(spark, str(tmp_path), [], [])
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
