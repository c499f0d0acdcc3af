"""Jobs that run each corpus operator on a full table, given a Spark session and a data directory.

The directory contains ``documents`` (doc_id, text, lang, source, n_chars), ``labels`` (doc_id,
quality), ``benchmark`` (item_id, text), ``pages`` (page_id, url, html) and ``conversations``
(conv_id, turn, role, text), each as ``<name>.parquet``.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from citygrain.llm import chat, context_mixing, mixing, quality_rules, secret_scan
from citygrain.llm.decontamination import find_contamination
from citygrain.llm.frames import (
    DOC_KEY_COLUMNS,
    digest_id_lists,
    document_key,
    checkpoint_with_metrics,
    checkpoint_no_broadcast,
    clean_text_column,
    split_words,
)
from citygrain.llm.jaccard_join import JaccardJoin, cluster_near_duplicates
from citygrain.llm.main_text import extract_main_text, learn_weights
from citygrain.llm.periodic_runs import find_runs, most_repetitive_run
from citygrain.llm.personal_data import DETECTORS, find_personal_data
from citygrain.llm.prefix_trie import prefix_trie
from citygrain.llm.quality_model import train_and_score_quality
from citygrain.llm.repeats import remove_repeats
from citygrain.llm.spans import count_spans_of_kind, format_spans
from citygrain.llm.topics import term_vector, with_topics
from citygrain.llm.unigrams import score_unigrams
from citygrain.sources.raw import RawTables

# Rebalance languages less than sources and topics, to avoid oversampling low-resource languages.
MIX_TARGETS = {
    "source": mixing.tempered(0.5),
    "lang": mixing.tempered(0.7),
    "topic": mixing.tempered(0.5),
}


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return RawTables(spark, data_dir).as_stored(name)


def held_out() -> Column:
    """Return a predicate for the third of the documents held out to evaluate the classifier."""
    return F.crc32(F.col("doc_id").cast("string")) % 3 == 1


def trusted_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the positive quality labels in the classifier's training split."""
    return table(spark, data_dir, "labels").filter(
        (F.col("quality") == 1) & ~held_out()
    )


def balanced_mix(
    docs: DataFrame, keep_columns: list[str], budget_share: float = 0.5
) -> DataFrame:
    """Sample ``budget_share`` of the words in ``docs`` according to :data:`MIX_TARGETS`.

    The result has ``keep_columns``, ``topic``, ``n_tokens`` and the columns added by
    :func:`~citygrain.llm.mixing.mix`, whose edge-case handling applies. Topics are learned unless
    ``docs`` has that column. A null or empty text has no tokens, and long texts are not truncated.
    """
    has_topics = "topic" in docs.columns
    features, metrics = checkpoint_with_metrics(
        docs.select(
            *keep_columns,
            "topic" if has_topics else term_vector(clean_text_column()).alias("terms"),
            F.size(split_words(clean_text_column())).cast("bigint").alias("n_tokens"),
        ),
        tokens=F.sum("n_tokens"),
    )
    features = features if has_topics else with_topics(features)
    return mixing.mix(features, MIX_TARGETS, budget_share * (metrics["tokens"] or 0))


def _span_report_columns(
    base_spans: Column, spans: Column, kinds: list[str]
) -> list[Column]:
    return [
        *(count_spans_of_kind(base_spans, kind).alias(f"n_{kind}") for kind in kinds),
        F.sha2(format_spans(base_spans), 256).alias("base_sha256"),
        format_spans(spans).alias("spans"),
    ]


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's credential spans, with counts and a digest for the core rules."""
    kinds = [rule.kind for rule in secret_scan.CORE_RULES]
    core_spans = F.filter("secrets", lambda span: span.kind.isin(kinds))
    scanned = secret_scan.scan_secrets(table(spark, data_dir, "documents"))
    return scanned.select(
        "doc_id", *_span_report_columns(core_spans, F.col("secrets"), kinds)
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's sample count in a mix balanced by source, language and topic."""
    mixed = balanced_mix(
        table(spark, data_dir, "documents"), ["doc_id", "source", "lang"]
    )
    return mixed.withColumn("sampled", F.col("copies") > 0)


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each document for benchmark contamination and report its best-matching item."""
    docs, benchmark = (
        table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return find_contamination(docs, benchmark)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's predicted quality score and whether its label was held out."""
    docs = table(spark, data_dir, "documents")
    return train_and_score_quality(docs, trusted_documents(spark, data_dir)).select(
        "doc_id",
        held_out().alias("held_out"),
        "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"),
    )


def personal_data_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII spans, with counts and a digest of the unobfuscated ones."""
    kinds = [detector.kind for detector in DETECTORS]
    plain_spans = F.filter("identifiers", lambda span: ~span.disguised)
    scanned = find_personal_data(table(spark, data_dir, "documents"))
    return scanned.select(
        "doc_id", *_span_report_columns(plain_spans, F.col("identifiers"), kinds)
    )


def rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return text statistics per document, with flags for failing a core rule and passing all."""
    metric_names = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    evaluated = quality_rules.apply_rules(
        table(spark, data_dir, "documents"), report=metric_names
    )
    metrics = {name: F.col(name) for name in metric_names}
    violations = F.array(*(rule(metrics) for rule in quality_rules.CORE_RULES.values()))
    return evaluated.select(
        "doc_id",
        *metric_names,
        F.array_contains(violations, True).alias("base_failed"),
        "kept",
    )


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents using three-word shingles and a 0.9 Jaccard threshold."""
    return cluster_near_duplicates(
        table(spark, data_dir, "documents"), JaccardJoin(3, 0.9)
    )


def page_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the article text of each web page."""
    pages = table(spark, data_dir, "pages")
    extracted = extract_main_text(pages, learn_weights(pages))
    return extracted.select(
        "page_id", "url", "text", F.length("text").cast("bigint").alias("n_chars")
    )


def chat_transcripts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render each conversation for fine-tuning, with the spans to train on."""
    turns = table(spark, data_dir, "conversations")
    return chat.format_conversations(chat.events_from_turns(turns))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove repeated 35-word passages; report each document's removal count and output digest."""
    cleaned = remove_repeats(table(spark, data_dir, "documents"), min_words=35)
    return cleaned.select(
        "doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256")
    )


def conversation_prefixes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every distinct conversation prefix and the tokens saved by sharing it."""
    return trie_report(table(spark, data_dir, "conversations"))


def trie_report(turns: DataFrame, conv_ids: DataFrame | None = None) -> DataFrame:
    """Return each :func:`prefix_trie` node with a digest of the conversations that end there."""
    trie = prefix_trie(turns, conv_ids)
    digests = digest_id_lists(trie.ends, "node", "conv_id")
    return trie.nodes.join(digests.hint("merge"), "node", "left").selectExpr(
        *(
            "bigint(conv_id) AS conv_id",
            "depth",
            "bigint(parent_conv_id) AS parent_conv_id",
        ),
        *("n_convs", "n_children", "n_leaves", "saved_tokens"),
        "coalesce(sha256, sha2('', 256)) AS ends_sha256",
    )


def periodic_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find short word sequences repeated at least four times in a row in each document."""
    return run_report(table(spark, data_dir, "documents"))


def run_report(docs: DataFrame) -> DataFrame:
    """Return each document's run count, most repetitive run, and run and collapsed-text digests."""
    lines = F.transform(
        "runs",
        lambda run: F.format_string("%d,%d,%d\n", run.start, run.length, run.period),
    )
    return (
        find_runs(docs.select("doc_id", "text"))
        .withColumn("top", most_repetitive_run("runs"))
        .select(
            *("doc_id", F.size("runs").cast("bigint").alias("n_runs"), "top.*"),
            F.expr("1000 * top.length DIV top.period AS exponent_milli"),
            F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"),
            F.sha2("collapsed", 256).alias("collapsed_sha256"),
        )
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each text's likelihood under a context-mixing model and a unigram baseline.

    One seventh of the documents is ``held_out`` from training for both models.
    """
    is_held_out = F.crc32(F.col("doc_id").cast("string")) % 7 == 2
    docs = table(spark, data_dir, "documents").select(
        "doc_id", is_held_out.alias("held_out"), "text"
    )
    model = context_mixing.train(docs.filter("NOT held_out"))
    scored = context_mixing.score_texts(docs.select(*document_key(), "text"), model)
    score_aggs = (F.max(name).alias(name) for name in ("score", "bits_per_byte"))
    text_scores = checkpoint_no_broadcast(
        scored.groupBy(*DOC_KEY_COLUMNS).agg(*score_aggs)
    )
    baseline = score_unigrams(docs.select("*", *document_key()), ~F.col("held_out"))
    return baseline.join(text_scores, DOC_KEY_COLUMNS).drop(*DOC_KEY_COLUMNS)
