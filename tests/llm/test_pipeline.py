import random
from collections import Counter

import pytest

import corpus_pipeline
from citygrain.sources.warehouse import Warehouse
from tests.llm.corpus import (
    BLANK_TEXTS,
    apply_random_edits,
    prose,
    with_conflicting_columns,
)
from tests.support import data_dir, make_df

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int",
    "benchmark": "item_id bigint, text string",
}


def store(spark, base_dir, **rows_by_table) -> str:
    for name, schema in SCHEMAS.items():
        df = with_conflicting_columns(
            make_df(spark, rows_by_table.get(name, []), schema)
        )
        df.write.parquet(f"{base_dir}/{name}.parquet")
    return str(base_dir)


def test_each_stage_removes_its_injected_bad_data(spark, tmp_path):
    rng = random.Random(19)
    texts = {
        doc_id: " ".join(prose(rng, 150, vocabulary=20_000)) for doc_id in range(400)
    }
    benchmark_text = " ".join(prose(rng, 25))
    # The low-quality texts and the password are synthetic test data.
    low_quality = {
        400 + doc_id: texts[doc_id].upper().replace(" ", "!! ") for doc_id in range(60)
    } | {460: None, 461: ""}
    duplicates = {
        470: texts[5],
        471: " ".join(apply_random_edits(rng, texts[6].split(), 1)),
    }
    texts[7] += f" {benchmark_text} and more"
    texts[8] += " password=correct-horse"
    rows = [
        (
            doc_id,
            text,
            rng.choice(["en", "fr", None]),
            rng.choice(["a", "a", "a", None]),
            len(text or ""),
        )
        for doc_id, text in (texts | low_quality | duplicates).items()
    ]
    labels = [(doc_id, 1) for doc_id in range(0, 400, 2)] + [(400, 0), (1, None)]
    input_dir = store(
        spark,
        tmp_path,
        documents=[*rows, rows[9]],
        labels=labels,
        benchmark=[(1, benchmark_text)],
    )

    mixed_rows = corpus_pipeline.run(spark, input_dir, f"{input_dir}/out").collect()
    warehouse = Warehouse(spark, f"{input_dir}/out")
    stage_dfs = [warehouse.read("corpus", name) for name, _ in corpus_pipeline.STAGES]
    assert all(
        df.dtypes == make_df(spark, [], SCHEMAS["documents"]).dtypes
        for df in stage_dfs[:-1]
    )
    filtered, deduplicated, decontaminated, redacted = (
        sorted(map(tuple, df.collect())) for df in stage_dfs[:-1]
    )
    assert filtered == [*rows[:10], *rows[9:400], *rows[-2:]]
    assert deduplicated == rows[:400]
    assert decontaminated == rows[:7] + rows[8:400]
    redacted_text = texts[8].replace("password=correct-horse", "[ASSIGN]")
    assert redacted == [
        *rows[:7],
        (8, redacted_text, *rows[8][2:4], len(redacted_text)),
        *rows[9:400],
    ]
    assert 170 < len(mixed_rows) < 230 and {row[:5] for row in mixed_rows} <= set(
        redacted
    )
    assert 0.55 < sum(row.source == "a" for row in mixed_rows) / len(mixed_rows) < 0.7


def test_handles_empty_tables(spark, tmp_path):
    assert corpus_pipeline.run(spark, store(spark, tmp_path)).collect() == []


@pytest.mark.parametrize("name", [name for name, _ in corpus_pipeline.STAGES])
def test_each_stage_handles_blank_long_and_duplicate_rows(spark, tmp_path, name):
    rng = random.Random(25)
    texts = [
        *BLANK_TEXTS,
        *(" ".join(prose(rng, n_words)) for n_words in [60_000, *[150] * 30]),
    ]
    rows = [(doc_id, text, None, None, None) for doc_id, text in enumerate(texts)] + [
        (4, texts[4])
    ]
    input_dir = store(
        spark, tmp_path, documents=rows, labels=[(doc_id, 1) for doc_id in range(3, 34)]
    )
    docs_df = spark.read.parquet(f"{input_dir}/documents.parquet")
    result = dict(corpus_pipeline.STAGES)[name](spark, docs_df, input_dir).collect()
    assert all(row.text == texts[row.doc_id] for row in result)
    row_counts = Counter(row.doc_id for row in result)
    assert [row_counts[doc_id] for doc_id in range(3)] == [
        name not in ("quality_classifier", "source_mixing")
    ] * 3
    if name not in ("quality_classifier", "source_mixing"):
        assert (row_counts[3], row_counts[4]) == (
            1,
            1 if name == "near_duplicates" else 2,
        )


def test_runs_end_to_end_on_smallest_dataset(spark):
    mixed_rows = corpus_pipeline.run(spark, data_dir("sf0.001")).collect()
    assert len(mixed_rows) > 50 and max(row.target_miss for row in mixed_rows) <= 1e-3
