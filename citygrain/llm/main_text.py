"""Extract the article of a web page as its maximum-scoring run of tokens.

Based on Pasternack and Roth, *Extracting Article Text from the Web with Maximum Subsequence
Segmentation* (2009). Words get positive scores and tags negative ones, based on how often similar
tokens occur inside the article on labelled pages. Labels come from pages whose markup declares
their article. A token's only features are its element, its proximity to the headline and its
enclosing class, so the weights generalize to pages without such markup.
"""

import math
from collections import Counter
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, field
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from citygrain.llm.frames import bounded_sample, clean_text_column, with_fields
from citygrain.llm.html_tokens import (
    AS_ARTICLE,
    AS_MAIN,
    BY_NAME,
    Token,
    is_inline,
    tokenize,
)
from citygrain.llm.words import iter_chunks

# Zones: a token's position relative to the headline.
NEAR, FAR, ANYWHERE = "near", "far", "anywhere"

# The share of a page's prose that content markup of each rank must cover to be used as a label.
_MIN_CONTENT_SHARE = {AS_ARTICLE: 0.1, AS_MAIN: 0.1, BY_NAME: 0.5}
_HEADLINE_SHARE = 0.1
# Elements commonly found inside an article.
_PROSE_TAGS = frozenset(
    "p br h1 h2 h3 h4 h5 h6 blockquote pre figure figcaption ul ol li dl dt dd tr td th".split()
)
# Elements that hold only part of an article. Excludes td, which may be a whole layout column.
_ARTICLE_PART_TAGS = _PROSE_TAGS - {"td"} | {
    "section",
    "header",
    "hgroup",
    "table",
    "tbody",
}
# Strength of the prior, as a pseudo-count of labelled tokens.
_PRIOR_TOKENS = 20
# Used to clip probabilities away from 0 and 1, so that every weight is bounded.
_DOUBT = 0.02


def _label_content_tokens(tokens: Sequence[Token]) -> list[bool]:
    """Label content tokens from the highest-ranked reliable markup; return [] if there is none."""
    prose_by_rank = Counter()
    for token in tokens:
        prose_by_rank[token.declared] += token.prose
    for rank, min_share in _MIN_CONTENT_SHARE.items():
        covered_words = sum(
            words for declared, words in prose_by_rank.items() if declared >= rank
        )
        if covered_words > min_share * prose_by_rank.total():
            runs = [
                list(run) for _, run in groupby(tokens, lambda t: t.declared >= rank)
            ]
            declared_mask = [run[0].declared >= rank for run in runs]
            # Teasers and comments are marked up as articles too, but lack the page's headline.
            headline_mask = [
                is_declared and _has_headline(run)
                for is_declared, run in zip(declared_mask, runs)
            ]
            content_mask = (
                headline_mask
                if rank == AS_ARTICLE and any(headline_mask)
                else declared_mask
            )
            return [
                is_content for is_content, run in zip(content_mask, runs) for _ in run
            ]
    return []


def _has_headline(tokens: Sequence[Token]) -> bool:
    return any(token.name == "h1" for token in tokens)


def _assign_zones(tokens: Sequence[Token]) -> list[str]:
    """Assign token zones; ``NEAR`` is the smallest container with the headline and enough prose.

    Falls back to the longest text if the page has no headline.
    """
    candidates = [
        (t.name == "h1", t.prose, -i) for i, t in enumerate(tokens) if t.words
    ]
    if candidates:
        is_headline, _, negated_index = max(candidates)
        first = last = -negated_index
        covered_words = 0
        min_words = _HEADLINE_SHARE * sum(prose for _, prose, _ in candidates)
        for depth in range(tokens[first].depth, 1, -1):
            while tokens[first - 1].depth >= depth:
                first -= 1
                covered_words += 0 if is_headline else tokens[first].prose
            while last + 1 < len(tokens) and tokens[last + 1].depth >= depth:
                last += 1
                covered_words += tokens[last].prose
            element = tokens[first - 1].name.lstrip("<")
            if element in ("body", "html"):
                break
            # In HTML, a heading's scope never extends beyond its enclosing article.
            is_complete = covered_words > min_words or element == "article"
            if (
                is_complete
                and element not in _ARTICLE_PART_TAGS
                and not is_inline(element)
            ):
                return [NEAR if first <= i <= last else FAR for i in range(len(tokens))]
    return [ANYWHERE] * len(tokens)


def _content_prior(name: str, zone: str) -> float:
    """Return the prior probability that a token is content."""
    is_tag = name.startswith("<")
    if name.lstrip("</") in _PROSE_TAGS or is_tag and is_inline(name):
        near = 0.97
        anywhere = 0.8
        far = 0.5 if is_tag else 0.12
    elif is_tag:
        near, anywhere, far = 0.9, 0.1, 0.05
    else:
        near, anywhere, far = (0.5, 0.1, 0.02) if name == "a" else (0.9, 0.5, 0.04)
    return {NEAR: near, ANYWHERE: anywhere, FAR: far}[zone]


@dataclass(frozen=True)
class TokenWeights:
    """Content and total counts of labelled tokens, keyed by (token name or class label, zone).

    Unknown tags share one name and labels are hashed, so there are under 15,000 entries.
    """

    counts: Mapping[tuple[str, str], tuple[int, int]] = field(default_factory=dict)

    def weight(self, name: str, zone: str, label: int = 0) -> float:
        """Return the content probability for a word, or the log probability for a tag."""
        prior = _content_prior(name, zone)
        prob = self._updated(prior, name, zone)
        if zone == ANYWHERE:
            # Shrink towards the prior, since unstructured pages differ from the training pages.
            prob = 0.75 * prob + 0.25 * prior
        prob = min(max(self._updated(prob, str(label), zone), _DOUBT**2), 1 - _DOUBT**2)
        return math.log(max(prob, _DOUBT)) if name.startswith("<") else prob

    def _updated(self, prior: float, feature: str, zone: str) -> float:
        content, total = self.counts.get((feature, zone), (0, 0))
        return (content + _PRIOR_TOKENS * prior) / (total + _PRIOR_TOKENS)


def learn_weights(pages: DataFrame, max_pages: int = 4_000) -> TokenWeights:
    """Learn token weights from a hash-based sample of at most ``max_pages`` pages.

    Only pages that declare an article are counted. If there are none, and for unseen tokens, the
    weights fall back to the built-in priors.
    """

    def count_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        token_counts = Counter()
        for html in (value.as_py() for batch in batches for value in batch["html"]):
            tokens = [
                token for token in tokenize(html) if token.words or not token.text
            ]
            for token, is_content, zone in zip(
                tokens, _label_content_tokens(tokens), _assign_zones(tokens)
            ):
                for name in (
                    (token.name, str(token.label)) if token.label else (token.name,)
                ):
                    token_counts.update(
                        (name, zone_key, is_content) for zone_key in {zone, ANYWHERE}
                    )
        if token_counts:
            columns = [*zip(*token_counts), list(token_counts.values())]
            yield pa.record_batch(
                dict(zip(("name", "zone", "content", "tokens"), columns))
            )

    sample = bounded_sample(
        pages.select(clean_text_column("html").alias("html")), max_pages, "html"
    )
    counts = (
        sample.repartition(pages.sparkSession.sparkContext.defaultParallelism)
        .mapInArrow(
            count_tokens, "name string, zone string, content boolean, tokens bigint"
        )
        .groupBy("name", "zone")
        .agg(F.expr("sum(int(content) * tokens)"), F.sum("tokens"))
    )
    return TokenWeights({row[:2]: row[2:] for row in counts.collect()})


def max_subarray(scores: Sequence[float]) -> range:
    """Return the earliest maximum-sum range (Kadane's algorithm); empty if no score is positive."""
    best_range = range(0)
    best_sum = 0.0
    start = 0
    running_sum = 0.0
    for i, score in enumerate(scores):
        if running_sum <= 0:
            start, running_sum = i, 0.0
        running_sum += score
        if running_sum > best_sum:
            best_range = range(start, i + 1)
            best_sum = running_sum
    return best_range


def extract_article_text(html: str, weights: TokenWeights) -> str:
    """Return the whitespace-normalized text of the blocks that overlap the top-scoring run."""
    tokens = tokenize(html)
    features = [
        (token.name, zone, token.label)
        for token, zone in zip(tokens, _assign_zones(tokens))
    ]
    feature_weights = {feature: weights.weight(*feature) for feature in set(features)}
    run = max_subarray(
        [
            feature_weights[f] * (token.words if token.text else 1)
            for f, token in zip(features, tokens)
        ]
    )
    if not run:
        return ""
    first = tokens[run[0]].block
    last = tokens[run[-1]].block
    article_tokens = (
        token for token in tokens if token.text and first <= token.block <= last
    )
    blocks = groupby(article_tokens, lambda token: token.block)
    return " ".join(
        " ".join("".join(token.text for token in block) for _, block in blocks).split()
    )


def extract_main_text(pages: DataFrame, weights: TokenWeights) -> DataFrame:
    """Extract the article from each full ``html`` page into a ``text`` column, without a shuffle.

    Scripts, styles and elements marked up as menus, headers, footers, sidebars, notices, adverts,
    forms or comments are removed, even inside the article. Character references are decoded. A null
    or empty page, or one without an article, yields an empty string. Duplicate rows are processed
    independently. An existing ``text`` column is replaced, and other columns pass through. Empty
    input returns an empty result.
    """

    @F.arrow_udf("string")
    def extract(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for chunk in iter_chunks(batch):
                texts = [
                    extract_article_text(html, weights)
                    for html in batch[chunk].to_pylist()
                ]
                yield pa.array(texts, pa.string())

    return with_fields(
        pages, F.struct(extract(clean_text_column("html")).alias("text"))
    )
