"""Turn ``documents`` into a training mix: filter, deduplicate, decontaminate, scrub, mix.

Each stage takes the session, the previous stage's output and the table directory. All but the
last return exactly the columns of ``documents``; extra columns are dropped. Empty input produces
empty output. No stage truncates long texts, and all but the near-duplicate stage process
duplicate rows independently.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from citygrain.llm import quality_model
from citygrain.llm.decontamination import drop_contaminated
from citygrain.llm.jaccard_join import JaccardJoin, drop_near_duplicates
from citygrain.llm.jobs import balanced_mix, table, trusted_documents
from citygrain.llm.secret_scan import scan_secrets
from citygrain.session import get_session, configure_shuffle_partitions
from citygrain.sources.warehouse import Warehouse

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows the quality classifier rejects, including null and empty texts. Keep duplicates."""
    model = quality_model.train(docs, trusted_documents(spark, sf_dir))
    return quality_model.filter_low_quality(docs.select(*COLUMNS), model)


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row per near-duplicate cluster, choosing the smallest ID.

    Null and empty texts never match and are kept. Rows with a null ID are dropped.
    """
    return drop_near_duplicates(
        docs.select(*COLUMNS), JaccardJoin(shingle_words=5, similarity=0.8)
    )


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows whose text contains a benchmark item. Null and empty texts are kept."""
    return drop_contaminated(docs.select(*COLUMNS), table(spark, sf_dir, "benchmark"))


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace credentials with placeholders and recompute ``n_chars``. Other rows are unchanged."""
    n_chars = F.when(F.size("secrets") > 0, F.length("redacted")).otherwise(
        F.col("n_chars")
    )
    scanned_df = scan_secrets(docs.select(*COLUMNS))
    return scanned_df.withColumns(
        {"text": F.col("redacted"), "n_chars": n_chars}
    ).select(*COLUMNS)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample a mix balanced by source, language and topic, with one row per numbered ``copy``.

    A null source or language is a separate category. Null and empty texts are never sampled.
    """
    sampled_df = balanced_mix(docs, COLUMNS).filter("copies > 0")
    return sampled_df.withColumn(
        "copy", F.explode(F.sequence(F.lit(1), "copies"))
    ).drop("copies")


STAGES = [
    ("quality_classifier", filter_quality),
    ("near_duplicates", deduplicate),
    ("decontamination", decontaminate),
    ("secret_scan", redact_secrets),
    ("source_mixing", mix_sources),
]


def run(spark: SparkSession, sf_dir: str, output_root: str | None = None) -> DataFrame:
    """Run all stages, writing each output as Parquet under ``corpus/`` for the next to read.

    ``output_root`` defaults to a new folder in the session's shared directory.
    """
    warehouse = Warehouse.at(spark, output_root)
    docs = table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = warehouse.write("corpus", name, stage(spark, docs, sf_dir))
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "--data", required=True, help="folder of documents, labels and benchmark"
    )
    parser.add_argument("--output", required=True, help="warehouse root")
    args, spark = parser.parse_args(), get_session()
    configure_shuffle_partitions(spark, args.data)
    print(f"The mix has {run(spark, args.data, args.output).count()} rows")


if __name__ == "__main__":
    main()
