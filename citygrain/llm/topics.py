"""Cluster texts into topics by spherical k-means on hashed term vectors, using built-in expressions.

Each vector is centred on the mean of its language; otherwise the clusters would only separate
languages. Vector components are integers, so sums are order-independent and the topics are
deterministic across retries.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from citygrain.llm.frames import let, checkpoint_stage
from citygrain.operators.joins import join_summary

# Each hash bucket is encoded as one character, so counting terms reduces to counting characters.
_BUCKET_ALPHABET = "0123456789ABCDEFGHIJKLMNOPQRSTUV"
_VECTOR_SCALE = 1_000


def term_vector(text: Column) -> Column:
    """Hash words into buckets and return the scaled square root of each relative frequency.

    Only words of seven or more letters count, since shorter ones are mostly function words. A text
    with no long words has a zero vector.
    """

    def hash_to_bucket(word: Column) -> Column:
        return F.lit(list(_BUCKET_ALPHABET))[
            F.pmod(F.hash(word), len(_BUCKET_ALPHABET))
        ]

    def build_vector(encoded: Column) -> Column:
        def compute_frequency(bucket: Column) -> Column:
            other_count = F.octet_length(F.replace(encoded, bucket))
            return F.zeroifnull(1 - F.try_divide(other_count, F.octet_length(encoded)))

        return F.transform(
            F.lit(list(_BUCKET_ALPHABET)),
            lambda b: (_VECTOR_SCALE * F.sqrt(compute_frequency(b))).cast("int"),
        )

    long_words = F.regexp_extract_all(F.lower(text), F.lit(r"\p{L}{7,}"), 0)
    return let(F.array_join(F.transform(long_words, hash_to_bucket), ""), build_vector)


def with_topics(docs: DataFrame, topics: int = 8, passes: int = 6) -> DataFrame:
    """Replace ``terms``, a :func:`term_vector`, with the zero-based id of its nearest ``topic``.

    Each pass scans all vectors and collects only one centroid per topic to the driver. ``docs`` is
    read several times, so materialise it first. A null ``lang`` is treated as its own language,
    identical texts in one language get the same topic, and empty input returns an empty result.
    Other columns pass through.
    """
    vector_sum = F.array(
        *(F.sum(F.col("terms")[dim]) for dim in range(len(_BUCKET_ALPHABET)))
    )
    rows = docs.select(
        "lang", "terms", F.struct("*").dropFields("terms", "topic").alias("row")
    )
    lang_stats = rows.groupBy("lang").agg(
        vector_sum.alias("sums"), F.count("*").alias("docs")
    )
    centred = join_summary(rows, lang_stats, ["lang"], "docs").selectExpr(
        "row", "zip_with(terms, sums, (own, all) -> int(own - all DIV docs)) AS terms"
    )

    vectors = checkpoint_stage(centred.select("terms"))
    topic = F.pmod(F.hash("terms"), topics)
    for _ in range(passes):
        clusters = vectors.groupBy(topic).agg(vector_sum).collect()
        topic = (
            _nearest_centroid([centroid for _, centroid in sorted(clusters)])
            if clusters
            else topic
        )
    return centred.select("row.*", topic.alias("topic"))


def _nearest_centroid(centroids: list[list[int]]) -> Column:
    """Return the index of the centroid most cosine-similar to ``terms``; ties go to the first."""

    def to_unit_vector_sql(centroid: list[int]) -> str:
        norm = math.hypot(*centroid) or 1
        return f"array({', '.join(f'{value / norm!r}D' for value in centroid)})"

    dot_product = "aggregate(zip_with(terms, centre, (a, b) -> a * b), 0D, (sum, term) -> sum + term)"
    unit_vectors = ", ".join(map(to_unit_vector_sql, centroids))
    scores = F.expr(f"transform(array({unit_vectors}), centre -> {dot_product})")
    return let(scores, lambda arr: F.array_position(arr, F.array_max(arr)) - 1).cast(
        "int"
    )
