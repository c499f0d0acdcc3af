"""Small synthetic corpora for testing the text operators."""

import random
import re
from collections.abc import Iterable

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from citygrain.llm import sql
from tests.support import data_dir, make_df

# Names that collide with the operators' own columns (ignoring case), plus two that need quoting.
CONFLICTING_COLUMNS = (
    "row key_id key_text size shingles position weight segment group node features score trusted"
    " Secrets redacted identifiers kept rejected_by n_words repeats copies level_0 tokens share"
    " item_id part a.b back`tick"
).split()
BLANK_TEXTS = [None, "", " \t\n\x0b\x0c\r "]


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def prose(rng: random.Random, n_words: int, vocabulary: int = 5_000) -> list[str]:
    """Generate synthetic words of four to eight letters, some with accents."""
    syllables = "ba ce di fo gu ha jé ki lo mu ña pe ri so tü va we zi".split()
    word_ids = (rng.randrange(vocabulary) + len(syllables) for _ in range(n_words))
    return [
        "".join(syllables[n // 18**place % 18] for place in range(4) if n >= 18**place)
        for n in word_ids
    ]


def apply_random_edits(
    rng: random.Random, words: list[str], n_edits: int, vocabulary: int = 5_000
) -> list[str]:
    """Return a copy of ``words`` with random substitutions, insertions and deletions."""
    words = list(words)
    for _ in range(n_edits):
        pos = rng.randrange(len(words) + 1)
        words[pos : pos + rng.randint(0, 1)] = prose(rng, rng.randint(0, 1), vocabulary)
    return words


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.select(
        "*",
        *(
            F.lit("extra").alias(name)
            for name in CONFLICTING_COLUMNS
            if name not in df.columns
        ),
    )


def make_documents_df(
    spark: SparkSession, rows: Iterable[tuple[int | None, str | None]]
) -> DataFrame:
    """Build a multi-partition DataFrame of ``doc_id``, ``text`` and extra conflicting columns."""
    return with_conflicting_columns(
        make_df(spark, rows, "doc_id bigint, text string")
    ).repartition(3)


def run_reference_sql(job: str, scale: str) -> pa.Table:
    connection = duckdb.connect()
    connection.sql(
        f"CREATE VIEW documents AS FROM '{data_dir(scale)}/documents.parquet'"
    )
    return pa.table(connection.sql(sql.statement(job)).arrow())
