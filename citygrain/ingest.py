"""Ingest source files into the raw tables.

Each source has its own folder under ``downloads``, in which files can have any name. The folder is
named after the raw table, or after the layer or file for the two tables that combine multiple
sources.

A load stages the new rows and diffs them against the stored table. A single manifest then commits
the table and its change log atomically, so a rejected or interrupted load leaves the table intact.
"""

from collections.abc import Iterable, Mapping
from dataclasses import dataclass, field
from functools import partial
from itertools import groupby, starmap

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import AtomicType, DataType, StructType

from citygrain.errors import SourceError
from citygrain.functions.numbers import total
from citygrain.functions.text import quoted
from citygrain.operators.columns import fingerprint, union_all
from citygrain.operators.joins import BROADCAST_BYTES, Lookup, estimate_table_bytes
from citygrain.runtime import checkpoint, checkpoint_and_measure, run_concurrently
from citygrain.sources.catalog import DatasetVersion
from citygrain.sources.csv_audit import RECORD_ERRORS, RECORD, audit_delimited
from citygrain.sources.delimited import read_delimited, read_numbered_lines
from citygrain.sources.files import discard, exists, join_path, list_subfolders
from citygrain.sources.geojson import read_features
from citygrain.sources.raw import BATCH_TABLES, SCHEMAS, RawTables
from citygrain.sources.shapefile import read_shapefile
from citygrain.sources.warehouse import LANDED, Warehouse

MAP_LAYERS = (
    "green_spaces",
    "transit_stations",
    "bike_stations",
    "restaurants",
    "cycle_lanes",
)
STAT_FILES = ("income", "crime", "noise", "air", "catalog")
BLOCK_ATTRIBUTES = ("code_iris", "nom_iris", "insee_com", "nom_com")

# Source header to raw column mapping for each semicolon-delimited source.
HEADERS = {
    "rents": {
        "Année": "annee",
        "Numéro du quartier": "id_quartier",
        "Nom du quartier": "nom_quartier",
        "Secteurs géographiques": "secteur",
        "Nombre de pièces principales": "nb_pieces",
        "Epoque de construction": "epoque",
        "Type de location": "type_location",
        "Loyers de référence": "loyer_ref",
        "Loyers de référence majorés": "loyer_max",
        "Loyers de référence minorés": "loyer_min",
        "Numéro INSEE du quartier": "code_quartier_insee",
    },
    "social_housing": {
        "Identifiant livraison": "id_livraison",
        "Adresse du programme": "adresse",
        "Code postal": "code_postal",
        "Année du financement - agrément": "annee",
        "Bailleur social": "bailleur",
        "Nombre total de logements financés": "nb_logements",
        "Dont nombre de logements PLA I": "nb_plai",
        "Dont nombre de logements PLUS": "nb_plus",
        "Dont nombre de logements PLUS CD": "nb_plus_cd",
        "Dont nombre de logements PLS": "nb_pls",
        "Mode de réalisation": "mode_realisation",
        "Arrondissement": "arrondissement_texte",
        "Nature de programme": "nature_programme",
    },
    "facilities": {
        "Type d'équipement": "type_equipement",
        "Type": "type_label",
        "Domaine": "domaine",
        "Sous-domaine": "sous_domaine",
        "Code département et commune": "code_commune",
        "Lambert X": "lambert_x",
        "Lambert Y": "lambert_y",
    },
    "monuments": {
        "Reference": "id_monument",
        "Denomination_de_l_edifice": "nom",
        "Adresse_forme_editoriale": "adresse",
        "Nature_de_la_protection": "nature_protection",
        "Typologie_de_la_protection": "type_protection",
        "Date_et_typologie_de_la_protection": "date_protection",
        "Siecle_de_la_campagne_principale_de_construction": "siecle",
        "Departement_format_numerique": "departement",
        "coordonnees_au_format_WGS84": "coordonnees",
    },
    "trees": {
        "IDBASE": "id_arbre",
        "TYPE EMPLACEMENT": "type_emplacement",
        "DOMANIALITE": "domanialite",
        "ARRONDISSEMENT": "arrondissement_texte",
        "LIBELLE FRANCAIS": "nom_commun",
        "GENRE": "genre",
        "ESPECE": "espece",
        "CIRCONFERENCE (cm)": "circonf_cm",
        "HAUTEUR (m)": "hauteur_m",
        "STADE DE DEVELOPPEMENT": "stade",
        "REMARQUABLE": "remarquable",
    },
    "health_workers": {
        "Nom du professionnel": "nom",
        "Profession": "profession",
        "Adresse": "adresse",
        "Commune": "commune",
        "Coordonnées": "coordonnees",
    },
}

# Surrogate keys generated during ingestion, unrelated to a row's content.
LANDING_IDS = ("feature_id", "line_id")
# Size of one row hash in a broadcast table.
_BYTES_PER_HASH = 112


@dataclass(frozen=True)
class Layout:
    """Layout of a CSV source: its schema, the ``headers`` to rename, and its delimiter."""

    schema: str
    headers: Mapping[str, str] = field(default_factory=dict)
    sep: str = ","

    @property
    def types(self) -> dict[str, DataType]:
        """Column data types, keyed by source header."""
        header_by_column = {column: header for header, column in self.headers.items()}
        return {
            header_by_column.get(f.name, f.name): f.dataType
            for f in StructType.fromDDL(self.schema)
        }


LAYOUTS = {
    "property_sales": Layout(SCHEMAS["property_sales"]),
    **{
        table: Layout(SCHEMAS[table], headers, ";")
        for table, headers in HEADERS.items()
    },
}


def layouts_from(columns: DataFrame) -> dict[str, Layout]:
    """Return the built-in CSV layouts with overrides from a small metadata table.

    ``columns`` has one row per ``table_name`` and ``column_name``, ordered by ``column_id``, with
    the ``column_type`` and source ``header``. A renamed header therefore needs no code change.
    """
    layouts = dict(LAYOUTS)
    rows = columns.filter(F.col("table_name").isin(*LAYOUTS)).collect()
    rows.sort(key=lambda row: (row.table_name, row.column_id))
    for table, group in groupby(rows, lambda row: row.table_name):
        column_specs = list(group)
        schema = ", ".join(
            f"{quoted(row.column_name)} {row.column_type}" for row in column_specs
        )
        headers = {row.header: row.column_name for row in column_specs}
        layouts[table] = Layout(schema, headers, LAYOUTS[table].sep)
    return layouts


def list_downloaded_tables(spark: SparkSession, downloads: str) -> list[str]:
    """List the raw tables that have at least one source folder under ``downloads``."""
    table_by_source = dict.fromkeys(MAP_LAYERS, "map_features") | dict.fromkeys(
        STAT_FILES, "stat_lines"
    )
    found = {
        table_by_source.get(source, source)
        for source in list_subfolders(spark, downloads)
    }
    if found.isdisjoint(BATCH_TABLES):
        raise SourceError(f"There is no folder of any source under {downloads}")
    return [table for table in BATCH_TABLES if table in found]


def audit_downloads(
    spark: SparkSession, downloads: str, layouts: Mapping[str, Layout] = LAYOUTS
) -> DataFrame:
    """Audit each CSV source in ``downloads`` for data that a load would lose. Nothing is stored.

    Return the findings of :func:`~citygrain.sources.csv_audit.audit_delimited` by ``table_name``.
    """

    def audit_table(table: str) -> DataFrame:
        layout = layouts[table]
        findings = audit_delimited(
            spark, join_path(downloads, table), layout.types, layout.sep
        )
        return findings.select(F.lit(table).alias("table_name"), "*")

    audits = {
        t: partial(audit_table, t)
        for t in list_subfolders(spark, downloads)
        if t in layouts
    }
    if not audits:
        raise SourceError(f"There is no folder of any register under {downloads}")
    return union_all(run_concurrently(spark, audits).values())


def validate_audit_findings(findings: DataFrame, tolerance: float) -> None:
    """Raise if the error rate for any source, error type and column exceeds ``tolerance``."""
    finding_counts = findings.groupBy("table_name", "finding", "header").agg(
        F.sum("nb_found").alias("nb_found"),
        F.min(F.struct("path", "first_record_no")).alias("first"),
    )
    record_count_sql = (
        f"sum(IF(finding = '{RECORD}', nb_found, 0)) OVER (PARTITION BY table_name)"
    )
    worst = (
        finding_counts.filter(F.col("finding").isin(RECORD, *RECORD_ERRORS))
        .withColumn("share", F.expr(f"try_divide(nb_found, {record_count_sql})"))
        .filter((F.col("finding") != RECORD) & (F.col("share") > tolerance))
        .orderBy(F.desc("share"), "table_name", "finding", "header")
        .first()
    )
    if worst:
        column = f" under '{worst.header}'" if worst.header else ""
        raise SourceError(
            f"Source '{worst.table_name}' has {worst.finding}{column} in {worst.share:.1%} of its"
            f" records, such as record {worst.first.first_record_no} of {worst.first.path}"
        )


def ingest(
    downloads: str,
    raw: RawTables,
    tables: Iterable[str] = BATCH_TABLES,
    layouts: Mapping[str, Layout] = LAYOUTS,
    tolerance: float | None = None,
) -> DataFrame:
    """Create or replace raw tables and return their total, unchanged, added and removed row counts.

    A missing source or header aborts the load before any table is modified. If ``tolerance`` is
    set, so does a CSV source whose :func:`error rate <validate_audit_findings>` exceeds it. That
    check costs one extra read.
    """
    spark = raw.spark
    source_dfs = run_concurrently(
        spark,
        {
            table: partial(read_source, spark, downloads, table, layouts)
            for table in tables
        },
    )
    csv_layouts = {table: layouts[table] for table in source_dfs if table in layouts}
    if tolerance is not None and csv_layouts:
        validate_audit_findings(
            audit_downloads(spark, downloads, csv_layouts), tolerance
        )
    load_tasks = {
        table: partial(load_table, raw, table, df) for table, df in source_dfs.items()
    }
    return checkpoint(union_all(run_concurrently(spark, load_tasks).values()))


def load_table(raw: RawTables, table: str, rows: DataFrame) -> DataFrame:
    """Overwrite a raw table with ``rows``, log its :func:`changes`, and return a one-row summary.

    An unchanged table keeps its version, so downstream datasets do not become stale. Concurrent
    loads of a table are safe: each commits atomically and is diffed against the previous load.
    """
    load_number, loaded_df = _publish_load(raw, table, raw.loads.stage(table, rows))
    row_markers = loaded_df.selectExpr("1 AS row")
    added, removed = (total(F.expr(f"greatest({sign}copies, 0)")) for sign in "+-")
    return union_all(
        [row_markers, changes(raw, table, load_number).select("copies")]
    ).agg(
        F.lit(table).alias("table_name"),
        F.count("row").alias("nb_rows"),
        (F.count("row") - added).alias("nb_kept"),
        added.alias("nb_added"),
        removed.alias("nb_removed"),
    )


def _publish_load(
    raw: RawTables, table: str, version: DatasetVersion
) -> tuple[int, DataFrame]:
    """Commit a staged version as the next load and return the load number and table snapshot.

    If a concurrent load commits that number first, recompute the diff against its data and retry.
    """
    spark, loads = raw.spark, raw.loads
    new_snapshot = loads.snapshot({table: version})
    while True:
        load_number = count_loads(raw, table) + 1
        log_name = _changes_table_name(table, load_number)
        if not exists(spark, raw.path(table)):
            # The initial load inserts every row, so the table doubles as its change log.
            if loads.publish_once(log_name, {table: version, log_name: version}):
                return load_number, new_snapshot.read(table)
            continue
        old = raw.as_stored(table)
        diff, is_unchanged = _difference(old, new_snapshot.read(table))
        staged = {log_name: loads.stage(log_name, diff)} | (
            {} if is_unchanged else {table: version}
        )
        if not loads.publish_once(log_name, staged):
            discard(spark, loads.snapshot(staged).path(log_name))
        elif is_unchanged:
            discard(spark, new_snapshot.path(table))
            return load_number, old
        else:
            return load_number, new_snapshot.read(table)


def count_loads(raw: RawTables, table: str) -> int:
    """Return the number of committed loads for a table."""
    return sum(
        name.startswith(f"changes/{table}/") for name in raw.loads.snapshot().versions
    )


def changes(raw: RawTables, table: str, load_number: int) -> DataFrame:
    """Return the rows added and removed by a load. Load numbers start at 1.

    The sources have no reliable primary key, so full rows are compared as multisets with null-safe
    equality. ``copies`` is positive for inserts and negative for deletes; an update appears as one
    of each.
    """
    rows = (
        raw.loads.snapshot()
        .read(_changes_table_name(table, load_number))
        .drop(*LANDING_IDS)
    )
    return rows if "copies" in rows.columns else rows.selectExpr("*", "1L AS copies")


def _changes_table_name(table: str, load_number: int) -> str:
    return f"changes/{table}/{load_number:06d}"


def _difference(old: DataFrame, new: DataFrame) -> tuple[DataFrame, bool]:
    """Return the row-level diff and whether it is empty. Each row is shuffled at most once.

    If the changed rows' hashes can be broadcast, only the hashes of unchanged rows are shuffled.
    Hashing is skipped when the difference in row counts already rules out a broadcast.
    """
    combined = union_all(
        [new.selectExpr("*", "1 AS _sign"), old.selectExpr("*", "-1 AS _sign")]
    )
    data_schema = combined.drop("_sign", *LANDING_IDS).schema
    columns = list(map(quoted, data_schema.names))

    def compute_net_changes(rows: DataFrame, *keys: str) -> DataFrame:
        return (
            rows.groupBy(*keys)
            .agg(F.sum("_sign").alias("copies"))
            .filter("copies != 0")
        )

    count_diff = abs(new.count() - old.count())
    if count_diff and count_diff * _BYTES_PER_HASH > BROADCAST_BYTES.of(
        combined.sparkSession
    ):
        return compute_net_changes(combined, *columns), False
    hash_inputs = {
        f"_value_{i}": (
            F.col(name) if isinstance(f.dataType, AtomicType) else F.to_json(name)
        )
        for i, (f, name) in enumerate(zip(data_schema, columns))
    }
    combined = combined.withColumns(hash_inputs).withColumn(
        "_row", fingerprint(*hash_inputs)
    )
    hashes = compute_net_changes(combined, "_row").select("_row")
    hashes, metrics = checkpoint_and_measure(
        hashes, size=estimate_table_bytes(hashes), rows=F.count("*")
    )
    if (changed_hashes := Lookup(hashes, metrics["size"])).is_small:
        combined = combined.join(changed_hashes.hinted, "_row", "left_semi")
    return compute_net_changes(combined, *columns), not metrics["rows"]


def load_file(
    warehouse: Warehouse, name: str, path: str, layout: Layout | None = None
) -> DataFrame:
    """Load a source file of any size as typed records, each with its ``record_no`` in the file.

    The file is read as CSV if ``layout`` is given, and as a GeoJSON FeatureCollection otherwise.
    The ``landed/<name>`` table provides record-level lineage back to the source file.
    """
    spark = warehouse.spark
    if layout is None:
        records = read_features(spark, path, number="record_no")
    else:
        records = read_delimited(
            spark,
            path,
            layout.schema,
            sep=layout.sep,
            headers=layout.headers,
            number="record_no",
        )
    return warehouse.write(LANDED, name, records)


def compute_control_totals(
    raw: RawTables, tables: Iterable[str] = BATCH_TABLES
) -> DataFrame:
    """Compute row counts, null counts and totals per table and column for source reconciliation.

    ``total`` sums absolute values or string lengths. It is null for surrogate keys, JSON and
    geometries.
    """

    def build_column_stats(name: str, data_type: str) -> Column:
        amount = (
            F.length(name)
            if data_type == "string"
            else F.abs(F.col(name).cast("double"))
        )
        has_total = name not in (*LANDING_IDS, "props_json", "geom_json", "rings")
        return F.struct(
            F.lit(name).alias("column_name"),
            F.count("*").alias("nb_rows"),
            F.count_if(F.isnull(name)).alias("nb_missing"),
            (total(amount) if has_total else F.lit(None)).cast("double").alias("total"),
        )

    def profile_table(table: str) -> DataFrame:
        df = raw.as_stored(table)
        stats_df = df.agg(
            F.array(*starmap(build_column_stats, df.dtypes)).alias("columns")
        )
        return stats_df.select(F.lit(table).alias("table_name"), F.inline("columns"))

    return union_all(map(profile_table, tables))


def read_source(
    spark: SparkSession,
    downloads: str,
    table: str,
    layouts: Mapping[str, Layout] = LAYOUTS,
) -> DataFrame:
    """Read the source files for one raw table."""

    def get_source_dir(source: str) -> str:
        path = join_path(downloads, source)
        if not exists(spark, path):
            raise SourceError(
                f"Source '{source}' is missing: there is nothing at {path}"
            )
        return path

    if layout := layouts.get(table):
        return read_delimited(
            spark,
            get_source_dir(table),
            layout.schema,
            sep=layout.sep,
            headers=layout.headers,
            finite=True,
        )
    if table == "census_blocks":
        return read_shapefile(spark, get_source_dir(table), BLOCK_ATTRIBUTES)
    if table == "districts":
        properties = F.from_json("props_json", SCHEMAS[table]).dropFields("geom_json")
        features = read_features(spark, get_source_dir(table)).withColumn(
            "properties", properties
        )
        return features.select("properties.*", "geom_json")
    if table == "map_features":
        layers = (
            read_features(spark, get_source_dir(name)).withColumn("layer", F.lit(name))
            for name in MAP_LAYERS
        )
        return union_all(layers).select(
            _row_id("feature_id"), "layer", "props_json", "geom_json"
        )
    if table == "stat_lines":
        files = (
            read_numbered_lines(spark, get_source_dir(name)).withColumn(
                "file_name", F.lit(name)
            )
            for name in STAT_FILES
        )
        return union_all(files).select(
            _row_id("line_id"), "file_name", "line_no", "line_text"
        )
    raise ValueError(f"'{table}' is not a table that is landed from files")


def _row_id(name: str) -> Column:
    """Generate a unique row ID, stable across retries because the file scan is never shuffled."""
    return F.monotonically_increasing_id().alias(name)
