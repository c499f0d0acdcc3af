"""A positive-unlabelled (PU) quality classifier that uses trusted documents as positives.

Unlabelled text is a mixture of positives and negatives, so the loss on negatives is the loss on all
text minus the positives' share of it. Keeping this difference non-negative prevents overfitting
(Kiryo et al., *Positive-Unlabeled Learning with Non-Negative Risk Estimator*, 2017).
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from citygrain.llm.frames import (
    bounded_sample,
    lookup,
    checkpoint_stage,
    clean_text_column,
    uniform,
)
from citygrain.llm.words import TokenizedTexts, iter_chunks

# Word shapes whose relative frequencies work as features in any language with word separators.
_WORD_SHAPES = {
    "capitals": r"^\P{Ll}*\p{Lu}\P{Ll}+$",
    "letterless": r"^\PL+$",
    "symbols": r"""[^\pL\pM\pN.,;:!?'’"“”«»()-]""",
    "piled_marks": r"[^\pL\pM\pN]{2}",
    "digits": r"\pN",
    "sentence_ends": r"\pL[.!?]$",
    "short": r"^\pL{1,3}$",
    "overlong": r"^.{25}",
}
_FORM_FEATURES = (
    *_WORD_SHAPES,
    "stutters",
    "repeated_phrases",
    "line_breaks",
    "length",
)
_WORD_BUCKETS = 64
FEATURES = (*_FORM_FEATURES, *(f"words_{bucket}" for bucket in range(_WORD_BUCKETS)))

# Pseudocount added to each word count, so that one unusual word does not dominate a short text.
_SMOOTHING_WORDS = 1
_STEPS, _STEP_SIZE, _RIDGE = 400, 0.05, 1e-4
# Vocabulary features overfit easily, so their L2 penalty grows as the trusted set shrinks.
_VOCABULARY_RIDGE = 4.0
_SCORE_BINS = 1_000


def _hash_word_features(words: TokenizedTexts) -> np.ndarray:
    """Apply signed feature hashing to the square roots of each text's relative term frequencies."""
    keys, counts = np.unique(words.owner << 32 | words.codes, return_counts=True)
    text_idx = keys >> 32
    hashes = words.word_hashes().view(np.int64)[keys & 0xFFFFFFFF]
    values = np.sign(hashes) * np.sqrt(counts / words.counts[text_idx])
    flat_idx = text_idx * _WORD_BUCKETS + hashes % _WORD_BUCKETS
    return np.bincount(flat_idx, values, len(words.counts) * _WORD_BUCKETS).reshape(
        -1, _WORD_BUCKETS
    )


def _extract_features(texts: pa.Array) -> pa.Array:
    words = TokenizedTexts(texts)

    def count_per_text(mask: np.ndarray) -> np.ndarray:
        return np.bincount(words.owner[mask], minlength=len(texts))

    masks = (
        pc.match_substring_regex(words.vocabulary, shape)
        for shape in _WORD_SHAPES.values()
    )
    n_distinct_trigrams = np.array(
        [len(shingles) for shingles in words.shingle_sets(3)]
    )
    counts = [
        *(
            count_per_text(mask.to_numpy(zero_copy_only=False)[words.codes])
            for mask in masks
        ),
        count_per_text(
            (words.codes == np.roll(words.codes, -1)) & (words.remaining() > 1)
        ),
        np.maximum(words.counts - 2 - n_distinct_trigrams, 0),
        np.minimum(pc.count_substring(texts, "\n").to_numpy(), words.counts),
    ]
    ratios = np.column_stack(counts) / (words.counts + _SMOOTHING_WORDS)[:, None]
    features = np.column_stack(
        [ratios, np.log1p(words.counts) / 20, _hash_word_features(words)]
    )
    offsets = np.arange(len(texts) + 1, dtype=np.int32) * len(FEATURES)
    values = features.astype(np.float32).ravel()
    return pa.ListArray.from_arrays(offsets, values, mask=pa.array(words.counts == 0))


def text_features(text: Column) -> Column:
    """Compute surface and vocabulary :data:`FEATURES` of the full text; null if it has no words."""

    @F.arrow_udf("array<float>")
    def extract_features_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield from (_extract_features(batch[chunk]) for chunk in iter_chunks(batch))

    return extract_features_udf(text)


@dataclass(frozen=True)
class QualityModel:
    """A linear model: feature ``weights`` (bias last) and the estimated positive class ``prior``."""

    weights: tuple[float, ...]
    prior: float | None = None

    def score(self, features: Column) -> Column:
        """Return a quality score from 0 to 1 (higher is better). A text with no words scores 0."""
        *weights, bias = self.weights
        terms = F.zip_with(
            features, F.lit(weights), lambda feature, weight: feature * weight
        )
        margin = F.aggregate(terms, F.lit(bias), lambda acc, term: acc + term)
        return F.coalesce(1 / (1 + F.exp(-margin)), F.lit(0.0))


def _sigmoid(margins: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(margins / 2)


def _descend(
    weights: np.ndarray,
    gradient_fn: Callable[[np.ndarray], np.ndarray],
    n_positives: int,
) -> np.ndarray:
    """Run full-batch Adam with linear learning rate decay and an L2 penalty on all but the bias."""
    l2_penalty = np.append(np.full(len(weights) - 1, _RIDGE), 0)
    l2_penalty[len(_FORM_FEATURES) : len(FEATURES)] += _VOCABULARY_RIDGE / n_positives
    moment1 = np.zeros_like(weights)
    moment2 = np.zeros_like(weights)
    for step in range(1, _STEPS + 1):
        gradient = gradient_fn(weights) + l2_penalty * weights
        moment1 = 0.9 * moment1 + 0.1 * gradient
        moment2 = 0.99 * moment2 + 0.01 * gradient**2
        direction = (
            moment1 / (1 - 0.9**step) / (np.sqrt(moment2 / (1 - 0.99**step)) + 1e-12)
        )
        weights = weights - _STEP_SIZE * (1 - step / _STEPS) * direction
    return weights


def fit_ranker(positives: np.ndarray, unlabelled: np.ndarray) -> np.ndarray:
    """Fit a positive vs. unlabelled logistic regression; its scores rank but are uncalibrated."""

    def compute_gradient(weights: np.ndarray) -> np.ndarray:
        positive_term = _sigmoid(-positives @ weights) @ positives / len(positives)
        return (
            _sigmoid(unlabelled @ weights) @ unlabelled / len(unlabelled)
            - positive_term
        )

    start = np.zeros(positives.shape[1])
    return (
        _descend(start, compute_gradient, len(positives))
        if len(positives) * len(unlabelled)
        else start
    )


def estimate_prior(examples: DataFrame, score: Column) -> float:
    """Estimate the positive class prior of ``examples`` from the purest top range of ``score``.

    Above a high enough threshold nearly all examples are positive, so the fraction of the corpus
    above it equals the prior times the fraction of trusted examples above it. The threshold is
    chosen to minimise an upper confidence bound on that ratio (Garg et al., *Mixture Proportion
    Estimation and PU Learning*, 2021).
    """
    histogram = (
        examples.groupBy(F.floor(score * _SCORE_BINS).alias("bin"))
        .agg(F.count("*"), F.count("trusted"))
        .collect()
    )
    corpus_tail, trusted_tail = np.cumsum(
        [row[1:] for row in sorted(histogram, reverse=True)], axis=0
    ).T
    error_bound = sum(
        math.sqrt(math.log(40) / (2 * n)) for n in (corpus_tail[-1], trusted_tail[-1])
    )
    corpus_tail, trusted_tail = (
        tail[trusted_tail > 0] / tail[-1] for tail in (corpus_tail, trusted_tail)
    )
    best_idx = np.argmin((corpus_tail + error_bound) / trusted_tail)
    return min(float(corpus_tail[best_idx] / trusted_tail[best_idx]), 1.0)


def minimise_risk(
    positives: np.ndarray, unlabelled: np.ndarray, prior: float, start: np.ndarray
) -> np.ndarray:
    """Minimise ``prior * R+(positives) + max(0, R-(unlabelled) - prior * R-(positives))``.

    ``R+`` and ``R-`` are the mean sigmoid losses with rows labelled positive and negative.
    """

    def compute_risk(rows: np.ndarray, weights: np.ndarray) -> tuple[float, np.ndarray]:
        scores = _sigmoid(rows @ weights)
        return scores.mean(), (scores * (1 - scores)) @ rows / len(rows)

    def compute_gradient(weights: np.ndarray) -> np.ndarray:
        pos_risk, pos_grad = compute_risk(positives, weights)
        unlabelled_risk, unlabelled_grad = compute_risk(unlabelled, weights)
        neg_grad = unlabelled_grad - prior * pos_grad
        # A risk estimate below zero can only come from overfitting, so switch to gradient ascent.
        return (
            neg_grad - prior * pos_grad
            if unlabelled_risk >= prior * pos_risk
            else -neg_grad
        )

    return _descend(start, compute_gradient, len(positives))


def _build_examples(docs: DataFrame, trusted: DataFrame) -> DataFrame:
    trusted_ids = lookup(
        trusted.select("doc_id", F.lit(True).alias("trusted")).distinct()
    )
    doc_features = docs.select(
        "doc_id", text_features(clean_text_column()).alias("features")
    )
    return checkpoint_stage(doc_features.join(trusted_ids, "doc_id", "left"))


def _fit_model(examples: DataFrame, max_examples: int) -> QualityModel:
    in_first_fold = (uniform("features") < 0.5).alias("first_half")

    def collect_sample(df: DataFrame) -> tuple[np.ndarray, np.ndarray]:
        sampled = bounded_sample(df, max_examples, "doc_id", "features")
        features, folds = sampled.select("features", in_first_fold).toArrow().columns
        values = (
            features.combine_chunks().flatten().to_numpy().reshape(-1, len(FEATURES))
        )
        return np.column_stack([values, np.ones(len(values))]), folds.to_numpy()

    examples = examples.filter("features IS NOT NULL")
    (positives, positive_folds), (unlabelled, unlabelled_folds) = map(
        collect_sample, (examples.filter("trusted"), examples)
    )
    if not len(positives) or not len(unlabelled):
        return QualityModel((0.0,) * (len(FEATURES) + 1))

    # A ranker overestimates the positives it was trained on, so use out-of-fold scores.
    rankers = [
        fit_ranker(
            positives[positive_folds != fold], unlabelled[unlabelled_folds != fold]
        )
        for fold in (True, False)
    ]
    first_score, second_score = (
        QualityModel(tuple(r.tolist())).score(F.col("features")) for r in rankers
    )
    prior = estimate_prior(
        examples, F.when(in_first_fold, first_score).otherwise(second_score)
    )
    # A ranker estimates log(trusted density / corpus density); text is classified as positive when
    # the density ratio exceeds 1 / (2 * prior).
    start = np.mean(rankers, axis=0)
    start[-1] += math.log(2 * prior)
    return QualityModel(
        tuple(minimise_risk(positives, unlabelled, prior, start).tolist()), prior
    )


def train(
    docs: DataFrame, trusted: DataFrame, max_examples: int = 20_000
) -> QualityModel:
    """Train a quality model on ``docs``, with the ``doc_id`` values in ``trusted`` as positives.

    The weights are fitted on at most ``max_examples`` trusted and ``max_examples`` unlabelled
    documents, sampled by hash; the prior is estimated over all documents. Scores depend only on the
    text. Null, duplicate and unknown trusted ids have no effect. With no trusted text the model is
    untrained, and every text with at least one word scores 0.5.
    """
    return _fit_model(_build_examples(docs, trusted), max_examples)


def train_and_score_quality(
    docs: DataFrame, trusted: DataFrame, max_examples: int = 20_000
) -> DataFrame:
    """Fit as in :func:`train` and return each row's ``doc_id`` and ``score``, reading texts once.

    A null or empty text scores 0. Rows with a null or duplicate id are scored individually, and
    other columns are ignored. Empty input returns an empty result.
    """
    examples = _build_examples(docs, trusted)
    score = _fit_model(examples, max_examples).score(F.col("features"))
    return examples.select("doc_id", score.alias("score"))


def filter_low_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Return the rows that score at least 0.5, with all their columns and without a shuffle.

    Null and empty texts are dropped. Long texts are not truncated, duplicate rows are kept or
    dropped together, and empty input returns an empty result.
    """
    return docs.filter(model.score(text_features(clean_text_column())) >= 0.5)
