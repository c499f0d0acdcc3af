import math
import random
from collections import Counter, defaultdict
from itertools import batched

import numpy as np
import pytest
from pyspark.sql import functions as F

from citygrain.llm import context_mixing
from citygrain.llm.context_mixing import ContextMixing, Predictor, score_texts, train
from citygrain.llm.context_store import OddsLookup, Shard, unpack_ngram_counts
from citygrain.llm.jobs import language_model_scores
from citygrain.llm.unigrams import score_unigrams
from tests.llm.corpus import (
    BLANK_TEXTS,
    make_documents_df,
    prose,
    run_reference_sql,
    split_words,
)
from tests.support import assert_same_rows, assert_same_table, data_dir, physical_plan


def reference_code_lengths(
    train_texts: list[str], texts: list[str], settings: ContextMixing
) -> list[float]:
    """Compute each text's code length in bits, one bit at a time with unhashed contexts."""

    def iter_byte_contexts(text: str):
        data = b" " * 8 + text.encode().lower() + b"\xff"
        for pos in range(8, len(data)):
            word_offset = next(
                (lag for lag in range(8) if data[pos - 1 - lag] <= 32), 8
            )
            orders = (
                min(p.order, word_offset if p.within_word else 8)
                for p in settings.predictors
            )
            contexts = list(enumerate(data[pos - order : pos] for order in orders))
            yield [0, 1, 1, 2, 2, 2, 3, 3, 3][word_offset], contexts, f"{data[pos]:08b}"

    counts = Counter(
        (context, bits[: bit_index + 1])
        for text in train_texts
        for _, contexts, bits in iter_byte_contexts(text)
        for context in contexts
        for bit_index in range(8)
    )

    def log_odds(context: tuple, bit_prefix: str) -> float:
        ones, zeros = (counts[context, bit_prefix + bit] + 0.3 for bit in "10")
        return round(12 * math.log(ones / zeros)) / 12

    def compute_log_loss(samples: list[tuple]) -> float:
        mixer_weights, map_weights, total_bits = (
            np.array([p.weight for p in settings.predictors]),
            [1, 0],
            0,
        )
        for batch in batched(samples, 4 * settings.step_bytes):
            inputs, labels = map(np.array, zip(*batch))
            logits = inputs @ mixer_weights
            map_inputs = np.stack([logits, logits.clip(-2, 2)], axis=1)
            mixer_probs, final_probs = (
                1 / (1 + np.exp(-value)) for value in (logits, map_inputs @ map_weights)
            )
            total_bits -= np.log2(np.where(labels, final_probs, 1 - final_probs)).sum()
            mixer_weights = (
                mixer_weights + settings.mixer_rate * (labels - mixer_probs) @ inputs
            )
            map_weights = (
                map_weights + settings.map_rate * (labels - final_probs) @ map_inputs
            )
        return total_bits

    def compute_code_length(text: str) -> float:
        samples_by_mixer = defaultdict(list)
        for mixer_selector, contexts, bits in iter_byte_contexts(text):
            for bit_index, bit in enumerate(bits):
                inputs = [log_odds(context, bits[:bit_index]) for context in contexts]
                samples_by_mixer[mixer_selector, bit_index // 4].append(
                    (inputs, int(bit))
                )
        return sum(map(compute_log_loss, samples_by_mixer.values()))

    return list(map(compute_code_length, texts))


def generate_texts(
    seed: int, n_texts: int, n_words: int, vocabulary: int = 25
) -> list[str]:
    rng = random.Random(seed)
    return [" ".join(prose(rng, n_words, vocabulary)).title() for _ in range(n_texts)]


@pytest.fixture(scope="module")
def model(spark):
    return train(
        make_documents_df(
            spark, enumerate([*generate_texts(1, 60, 200, 400), *BLANK_TEXTS])
        )
    )


@pytest.mark.parametrize("part_bytes", [2**20, 100])
def test_code_lengths_match_sequential_reference(spark, part_bytes):
    # Use hash tables large enough that these few contexts rarely collide.
    hashed_predictors = Predictor(0, 0.1, bits=18), Predictor(2, 0.4, bits=20)
    predictors = (
        Predictor(8, 0.5, within_word=True),
        *hashed_predictors,
        Predictor(5, 0.2),
    )
    settings = ContextMixing(predictors, step_bytes=8, mixer_rate=0.004, map_rate=0.002)
    train_texts = generate_texts(1, 9, 30)
    texts = [*generate_texts(2, 3, 150), "", "ba\nce", *generate_texts(3, 2, 7)]
    model = train(
        make_documents_df(spark, enumerate(train_texts)), settings, part_bytes
    )
    docs = make_documents_df(spark, enumerate(texts))
    scored_rows = score_texts(docs, model, part_bytes).orderBy("doc_id").collect()
    expected = reference_code_lengths(train_texts, texts, settings)
    assert [row.bits for row in scored_rows] == pytest.approx(expected, rel=2e-3)


def test_next_byte_probabilities_sum_to_one(model):
    prefix = generate_texts(4, 1, 300, 400)[0].encode()
    sequences = [prefix, *(prefix + bytes([value]) for value in range(256))]
    tables = list(map(context_mixing._path_odds, model.odds))
    store = Shard(*unpack_ngram_counts(model.store.shards.toArrow().sort_by("shard")))
    prefix_loss, *extended_losses = context_mixing._code_lengths(
        sequences, tables, store.odds, model.settings
    )
    assert np.exp(prefix_loss - np.array(extended_losses)).sum() == pytest.approx(
        1, abs=1e-3
    )


def test_store_retains_all_contexts_regardless_of_corpus_size(spark):
    settings = ContextMixing((Predictor(6, 1.0),))
    sizes = []
    for n_texts in (1, 500):
        texts = generate_texts(10, n_texts, 400, 50_000)
        store = train(
            make_documents_df(spark, enumerate(texts)), settings, shard_bytes=60_000
        ).store
        padded_texts = [b" " * 6 + text.encode().lower() + b"\xff" for text in texts]
        expected = Counter(
            data[pos : pos + 7] for data in padded_texts for pos in range(len(data) - 6)
        )
        _, counts = unpack_ngram_counts(store.shards.toArrow())
        assert sorted(counts) == sorted(expected.values()) and store.n_grams == len(
            expected
        )
        sizes.append(store.n_grams)
    assert sizes[1] > 10 * sizes[0]


def test_odds_lookup_finds_known_ngrams_and_rejects_unknown_ones():
    rng = np.random.default_rng(11)
    ngrams, odds = rng.integers(1, 2**64, (2, 50_000), np.uint64)
    lookup = OddsLookup(ngrams, odds)
    indices = rng.integers(0, len(ngrams), 200_000)
    assert (lookup.odds(ngrams[indices]) == odds[indices]).all()
    with pytest.raises(ValueError, match="rows changed"):
        lookup.odds(ngrams[:1] + np.uint64(1))


def test_bits_per_byte_is_low_for_unseen_prose_and_high_for_shuffled_text(spark, model):
    (text,) = generate_texts(5, 1, 300, 400)
    # Synthetic noise: the same characters in random order.
    shuffled_text = "".join(random.Random(6).sample(text, len(text)))
    scored_df = score_texts(
        make_documents_df(spark, [(1, text), (2, shuffled_text)]), model
    )
    prose_row, shuffled_row = scored_df.orderBy("doc_id").collect()
    entropy = 300 * math.log2(400) / len(text.encode())
    assert (
        entropy < prose_row.bits_per_byte < 1.2 * entropy
        and shuffled_row.bits_per_byte > 6
    )
    assert prose_row.score == pytest.approx(-prose_row.bits * math.log10(2))


def test_segments_are_partitioned_round_robin_without_rehashing(
    spark, model, monkeypatch
):
    n_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    monkeypatch.setattr(context_mixing, "_n_parts", lambda *_: n_partitions)
    scored_df = score_texts(
        make_documents_df(spark, enumerate(["ba ce di"] * 200 * n_partitions)), model
    )
    partition_sizes = Counter(
        partition_id
        for (partition_id,) in scored_df.select(F.spark_partition_id()).collect()
    )
    assert len(partition_sizes) == n_partitions and max(partition_sizes.values()) < 270
    assert "hashpartitioning(segment" not in physical_plan(scored_df)


def test_edge_case_rows_are_scored_independently_without_truncation(spark, model):
    (text,), (long_text,) = generate_texts(7, 1, 90, 400), generate_texts(
        8, 1, 250_000, 400
    )
    rows = [
        (0, None),
        (1, ""),
        (2, text),
        (2, text),
        (None, text.encode().lower().decode()),
    ]
    rows += [(3, long_text), (4, long_text + " zzzz")]
    docs = make_documents_df(spark, rows)
    scored_rows = score_texts(docs, model).orderBy(F.asc_nulls_last("doc_id")).collect()
    (
        null_bits,
        empty_bits,
        text_bits,
        duplicate_bits,
        long_bits,
        extended_bits,
        lowercase_bits,
    ) = (row.bits for row in scored_rows)
    assert (
        null_bits == pytest.approx(empty_bits)
        and empty_bits > 0
        and extended_bits > long_bits + 20
    )
    assert [duplicate_bits, lowercase_bits] == pytest.approx(
        [text_bits] * 2
    ) and scored_rows[0].row == "extra"

    untrained_model = train(make_documents_df(spark, []))
    assert score_texts(
        docs.filter("doc_id = 2"), untrained_model
    ).first().bits_per_byte == pytest.approx(8)
    assert score_texts(make_documents_df(spark, []), model).collect() == []


def test_unigram_scores_match_reference_counts_across_segments(spark):
    texts = [
        *generate_texts(9, 40, 30, 900),
        *BLANK_TEXTS,
        "É é A a",
        "word " * 100_000,
    ]
    rows = [*enumerate(texts), (1, texts[1]), (None, "unseen")]
    tokens = [
        [word.encode().lower() for word in split_words(text)] + [b" "]
        for _, text in rows
    ]
    counts = Counter(
        t
        for (doc_id, _), doc_tokens in zip(rows, tokens)
        if doc_id and doc_id % 3
        for t in doc_tokens
    )
    smoothed_total = counts.total() + len(counts) + 1
    expected = [
        (doc_id, len(doc_tokens), sum(t in counts for t in doc_tokens), counts.total())
        + (
            sum(math.log10((counts[t] + 1) / smoothed_total) for t in doc_tokens),
            "extra",
        )
        for (doc_id, _), doc_tokens in zip(rows, tokens)
    ]
    columns = ["doc_id", "n_tokens", "n_known", "train_tokens", "base_score", "segment"]
    scored_df = score_unigrams(
        make_documents_df(spark, rows), F.col("doc_id") % 3 > 0, segment_bytes=40_000
    )
    assert_same_rows(scored_df.select(*columns).collect(), expected)

    untrained_df = score_unigrams(make_documents_df(spark, [(1, "a b")]), F.lit(False))
    assert untrained_df.select(*columns).first() == (1, 3, 0, 0, 0.0, "extra")
    assert score_unigrams(make_documents_df(spark, []), F.lit(True)).collect() == []


def test_job_matches_reference_sql_and_compresses_held_out_texts(spark):
    scores = language_model_scores(spark, data_dir("sf0.01")).toArrow()
    expected = run_reference_sql("unigram_scores", "sf0.01")
    assert_same_table(scores.select(expected.column_names), expected)
    held_out = scores.filter(scores["held_out"])
    assert (
        1 < np.median(held_out["bits_per_byte"]) < 3
        and max(scores["score"].to_numpy()) < 0
    )
