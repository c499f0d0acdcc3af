import random
import re
from collections import Counter

from citygrain.llm.frames import clean_text_column
from citygrain.llm.topics import term_vector, with_topics
from tests.llm.corpus import BLANK_TEXTS, prose, with_conflicting_columns
from tests.support import make_df, physical_plan


def assign_topics(spark, rows, **options):
    docs = with_conflicting_columns(
        make_df(spark, rows, "subject int, lang string, text string")
    )
    return with_topics(
        docs.withColumn("terms", term_vector(clean_text_column())), **options
    )


def test_topics_cluster_by_subject_not_language(spark):
    rng, rows = random.Random(26), []
    subject_words = [prose(rng, 40, 90_000) for _ in range(3)]
    for lang in ("en", None):
        common_words = prose(rng, 40, 90_000)
        for n in range(300):
            words = rng.choices(common_words, k=200) + rng.choices(
                subject_words[n % 3], k=100
            )
            rows.append((n % 3, lang, " ".join(words)))
    topics_df = assign_topics(spark, rows, topics=4)
    assert not re.search("Python|Arrow|Cartesian|NestedLoop", physical_plan(topics_df))
    assignments = topics_df.collect()
    clusters = [
        [row for row in assignments if row.topic == topic] for topic in range(4)
    ]
    assert (
        sum(
            max(Counter(row.subject for row in cluster).values())
            for cluster in clusters
        )
        > 0.95 * 600
    )
    assert {row.lang for row in max(clusters, key=len)} == {"en", None}


def test_handles_blank_texts_long_texts_and_empty_input(spark):
    texts = [*BLANK_TEXTS, "a b c", "volcanoes " * 200_000, "Volcanoes", "glaciers"]
    topics_df = assign_topics(
        spark, [(n, None, text) for n, text in enumerate(texts)], passes=2
    )
    *blank_topics, long_topic, short_topic, _ = (
        row.topic for row in topics_df.orderBy("subject").collect()
    )
    assert len(set(blank_topics)) == 1 and long_topic == short_topic != blank_topics[0]
    assert "terms" not in topics_df.columns and topics_df.first().row == "extra"
    assert assign_topics(spark, [], passes=1).collect() == []
