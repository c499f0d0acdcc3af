"""The raw layer: one Parquet table per source, read with an explicit schema.

Codes are always read as strings to preserve leading zeros and letters.
"""

from collections.abc import Iterable
from dataclasses import dataclass, field
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from citygrain.errors import SourceError
from citygrain.operators.columns import require_columns
from citygrain.runtime import run_concurrently
from citygrain.sources.catalog import Catalog
from citygrain.sources.delimited import LandedFile
from citygrain.sources.files import (
    UNLIMITED_FILE_AGE,
    exists,
    fingerprint_folder,
    join_path,
)

SCHEMAS = {
    "property_sales": """
        id_mutation string, date_mutation string, valeur_fonciere double, adresse_nom_voie string,
        code_postal string, code_commune string, type_local string, surface_reelle_bati double,
        nombre_pieces_principales int, longitude double, latitude double""",
    "rents": """
        id_quartier bigint, annee int, nom_quartier string, secteur int, nb_pieces int,
        epoque string, type_location string, loyer_ref double, loyer_max double, loyer_min double,
        code_quartier_insee string, geo_point_2d string""",
    "social_housing": """
        id_livraison string, adresse string, code_postal string, annee int, bailleur string,
        nb_logements int, nb_plai int, nb_plus int, nb_plus_cd int, nb_pls int,
        mode_realisation string, arrondissement_texte string, nature_programme string,
        geo_point_2d string""",
    "facilities": """
        type_equipement string, type_label string, domaine string, sous_domaine string,
        code_commune string, lambert_x double, lambert_y double""",
    "monuments": """
        id_monument string, nom string, adresse string, nature_protection string,
        type_protection string, date_protection string, siecle string, departement string,
        coordonnees string""",
    "trees": """
        id_arbre bigint, type_emplacement string, domanialite string, arrondissement_texte string,
        nom_commun string, genre string, espece string, circonf_cm double, hauteur_m double,
        stade string, remarquable string, geo_point_2d string""",
    "health_workers": """
        nom string, profession string, adresse string, commune string, code_insee string,
        coordonnees string""",
    "map_features": "feature_id bigint, layer string, props_json string, geom_json string",
    "districts": "c_ar string, c_arinsee string, l_ar string, surface double, geom_json string",
    "census_blocks": """
        code_iris string, nom_iris string, insee_com string, nom_com string,
        rings array<array<struct<x: double, y: double>>>""",
    "stat_lines": "line_id bigint, file_name string, line_no int, line_text string",
    "feed_polls": "poll_id bigint, feed string, polled_at timestamp, payload string",
}
BATCH_TABLES = tuple(name for name in SCHEMAS if name != "feed_polls")


@dataclass(frozen=True)
class RawTables:
    """Reads tables from the load catalog in ``folder``, falling back to ``<name>.parquet`` there.

    A fallback table can be a single file or a folder of files. If ``base`` is set, fallback tables
    are resolved against that read-only folder instead.
    """

    spark: SparkSession
    folder: str
    base: str | None = None
    _verified: set[str] = field(
        default_factory=set, init=False, repr=False, compare=False
    )

    @property
    def loads(self) -> Catalog:
        """The catalog of loaded tables, including the changes made by each load."""
        return Catalog(self.spark, join_path(self.folder, "loads"))

    def path(self, name: str) -> str:
        """Return the path to a table's current data."""
        snapshot = self.loads.snapshot()
        fallback_path = join_path(self.base or self.folder, f"{name}.parquet")
        return snapshot.path(name) if name in snapshot.versions else fallback_path

    def version(self, name: str) -> str:
        """Return a version identifier that changes whenever the table changes."""
        catalog_version = self.loads.snapshot().versions.get(name)
        return (
            catalog_version["folder"]
            if catalog_version
            else fingerprint_folder(self.spark, self.path(name))
        )

    def table(self, name: str) -> DataFrame:
        """Read a table with its declared schema.

        Raises :class:`SourceError` if the table or a column is missing. Reading a missing column
        as nulls would let a job overwrite valid results with empty ones.
        """
        path = self.path(name)
        if path not in self._verified:
            expected_columns = StructType.fromDDL(SCHEMAS[name]).names
            require_columns(self._stored_at(path, name).columns, expected_columns, name)
            self._verified.add(path)
        return self.spark.read.schema(SCHEMAS[name]).parquet(path)

    def as_stored(self, name: str) -> DataFrame:
        """Read a table with the schema inferred from its files."""
        return self._stored_at(self.path(name), name)

    def _stored_at(self, path: str, name: str) -> DataFrame:
        if not exists(self.spark, path):
            raise SourceError(f"Source '{name}' is missing: there is nothing at {path}")
        return self.spark.read.parquet(path)

    def stream(self, name: str, max_bytes_per_batch: int = 256 * 2**30) -> DataFrame:
        """Read a table as a file stream.

        A backlog is split across micro-batches, and files are never skipped because of their age.
        """
        folder, _, basename = self.path(name).rpartition("/")
        # Use a glob pattern so that the path can be either a single file or a folder.
        return (
            self.spark.readStream.schema(SCHEMAS[name])
            .options(
                maxBytesPerTrigger=max_bytes_per_batch, maxFileAge=UNLIMITED_FILE_AGE
            )
            .parquet(join_path(folder, f"{{{basename}}}"))
        )

    def layer(self, name: str) -> DataFrame:
        """Return the features of one GeoJSON source."""
        return self.table("map_features").filter(F.col("layer") == name)

    def landed_file(self, name: str) -> LandedFile:
        """Return one of the small CSV sources that are ingested as raw lines."""
        return LandedFile(
            self.table("stat_lines").filter(F.col("file_name") == name), name
        )

    def verify(self, names: Iterable[str] = BATCH_TABLES) -> None:
        """Validate tables concurrently, before a job overwrites any of its outputs."""
        run_concurrently(
            self.spark, {name: partial(self.table, name) for name in names}
        )
