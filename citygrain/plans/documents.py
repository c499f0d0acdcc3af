"""Build nested documents for district profiles and the source catalog."""

from collections.abc import Mapping
from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from citygrain.functions.numbers import round_exact
from citygrain.functions.text import split_list
from citygrain.operators.profiling import count_table_rows
from citygrain.plans.scorecard import SCORES
from citygrain.settings import DISTRICT_COL
from citygrain.sources.delimited import LandedFile


def district_profiles(scorecard: DataFrame, as_of: datetime | None = None) -> DataFrame:
    """Nest the scorecard metrics into six structs, rounded to their display precision."""

    def round_for_display(name: str, digits: int) -> Column:
        return round_exact(F.col(name), digits).alias(name.removeprefix("score_"))

    return scorecard.select(
        DISTRICT_COL,
        F.col("nom_arrondissement").alias("nom"),
        round_for_display("surface_km2", 2),
        F.struct(
            round_for_display("prix_m2_median", 0),
            round_for_display("evol_prix_2021_2024_pct", 1),
            round_for_display("loyer_ref_median", 1),
            round_for_display("loyer_max_median", 1),
            "nb_transactions",
            round_for_display("indice_pression_immo", 2),
        ).alias("immobilier"),
        F.struct(
            round_for_display("revenu_median", 0),
            round_for_display("taux_pauvrete", 1),
            round_for_display("indice_gini", 2),
            "nb_logements_sociaux",
        ).alias("social"),
        F.struct(*(round_for_display(score, 1) for score in SCORES)).alias("scores"),
        F.struct(
            "nb_commerces",
            "nb_restos_bars",
            "nb_scolaire",
            F.col("nb_sante").alias("nb_sante_bpe"),
            "nb_monuments",
        ).alias("attractivite"),
        F.struct(
            round_for_display("surface_verte_m2", 0),
            "nb_arbres",
            "nb_espaces_verts",
            "nb_pros_sante",
        ).alias("qualite_vie"),
        F.struct(
            "nb_stations_transport",
            "nb_stations_velib",
            "capacite_velib",
            "nb_troncons_velo",
        ).alias("mobilite"),
        _load_time(as_of).alias("date_maj"),
    )


def source_catalog(
    catalog: LandedFile, tables: Mapping[str, DataFrame], as_of: datetime | None = None
) -> DataFrame:
    """Return each source's metadata with its cleaned table's row count, null if it has no table."""
    metadata_cols = [
        "id",
        "source",
        "nom",
        "description",
        "producteur",
        "url",
        "licence",
    ]
    fields = [
        *metadata_cols,
        "format",
        "frequence_maj",
        "periode",
        "indicateur",
        "tags",
    ]
    entries = catalog.rows.select(*(catalog.field(name).alias(name) for name in fields))
    return entries.join(count_table_rows(tables, "source"), "source", "left").select(
        *metadata_cols,
        split_list("format").alias("format"),
        "frequence_maj",
        "periode",
        F.col("nb_rows").alias("nb_lignes"),
        "indicateur",
        split_list("tags").alias("tags"),
        _load_time(as_of).alias("date_integration"),
    )


def _load_time(as_of: datetime | None) -> Column:
    return F.lit(as_of or datetime.now(UTC))
