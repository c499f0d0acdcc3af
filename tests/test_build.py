"""End-to-end tests: ingest source files into raw tables, build the warehouse, serve requests."""

import csv
import json
import shutil
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from citygrain import build, ingest, serving
from citygrain.cli import main
from citygrain.errors import SourceError
from citygrain.jobs import blocks, feeds, gold, market, quality, silver, sql
from citygrain.jobs import districts as district_jobs
from citygrain.operators.spatial import ZoneIndex
from citygrain.plans import districts, maps, prices, rents, scorecard
from citygrain.requests import RequestHandler
from citygrain.serving import ServingTables
from citygrain.sources.raw import SCHEMAS, RawTables
from citygrain.sources.warehouse import GOLD, Warehouse
from tests.support import (
    assert_same_rows,
    assert_same_table,
    data_dir,
    connect_duckdb,
    append_raw_rows,
    physical_plan,
    collect_sorted,
    write_shapefile,
)


@pytest.fixture(scope="module")
def source():
    return data_dir("sf0.001")


@pytest.fixture(scope="module")
def expected(source):
    db = connect_duckdb(source)
    return lambda name: db.sql(sql.statement(name))


def write_downloads(source: str, downloads_dir: Path) -> None:
    """Write the sample tables using their publishers' file formats and headers."""

    def read_rows(table):
        return pq.read_table(f"{source}/{table}.parquet").to_pylist()

    def prepare_path(subdir, name):
        (downloads_dir / subdir).mkdir(parents=True)
        return downloads_dir / subdir / name

    def write_layer(name, features):
        geojson_features = [
            {"type": "Feature", "properties": p, "geometry": g and json.loads(g)}
            for p, g in features
        ]
        prepare_path(name, "layer.geojson").write_text(
            json.dumps(
                {"type": "FeatureCollection", "features": geojson_features}, indent=1
            )
        )

    for table, headers in {"property_sales": {}, **ingest.HEADERS}.items():
        header_by_column, records = {
            column: header for header, column in headers.items()
        }, read_rows(table)
        with prepare_path(table, "export.csv").open(
            "w", encoding="utf-8", newline=""
        ) as stream:
            writer = csv.writer(stream, delimiter=";" if headers else ",")
            writer.writerow(
                header_by_column.get(column, column) for column in reversed(records[0])
            )
            writer.writerows(reversed(record.values()) for record in records)
    for layer in ingest.MAP_LAYERS:
        features = (row for row in read_rows("map_features") if row["layer"] == layer)
        write_layer(
            layer,
            ((json.loads(row["props_json"]), row["geom_json"]) for row in features),
        )
    write_layer(
        "districts", ((row, row.pop("geom_json")) for row in read_rows("districts"))
    )
    for name in ingest.STAT_FILES:
        lines = sorted(
            (r["line_no"], r["line_text"])
            for r in read_rows("stat_lines")
            if r["file_name"] == name
        )
        prepare_path(name, "table.csv").write_text(
            "".join(f"{text}\r\n" for _, text in lines), encoding="utf-8"
        )
    records = [
        (*attributes, [[(v["x"], v["y"]) for v in ring] for ring in rings or []])
        for *attributes, rings in map(dict.values, read_rows("census_blocks"))
    ]
    write_shapefile(
        prepare_path("census_blocks", "blocks"),
        [n.upper() for n in ingest.BLOCK_ATTRIBUTES],
        records,
    )


@pytest.fixture(scope="module")
def root(spark, source, tmp_path_factory):
    build_dir = tmp_path_factory.mktemp("build")
    write_downloads(source, build_dir / "downloads")
    data_args = ["--data", str(build_dir / "raw")]
    main(["ingest", "--downloads", str(build_dir / "downloads"), *data_args], spark)

    # Simulate partial output from an interrupted build.
    (build_dir / "out/silver/sales").mkdir(parents=True)
    (build_dir / "out/silver/sales/part-0.parquet").write_text("cut off")
    for stages in (["silver"], ["gold"], ["documents", "serving"]):
        main(
            [
                "build",
                *data_args,
                "--output",
                str(build_dir / "out"),
                "--stages",
                *stages,
            ],
            spark,
        )
    return build_dir / "out"


@pytest.fixture(scope="module")
def tables(spark, root):
    return ServingTables.open(Warehouse(spark, str(root)))


def read_json_lines(directory):
    return [
        json.loads(line)
        for path in directory.rglob("*.json")
        for line in path.read_text().splitlines()
    ]


@pytest.mark.parametrize("name", [build.SCORECARD, build.BLOCK_PRICES])
def test_gold_built_from_files_matches_reference_sql(spark, root, expected, name):
    gold_df = Warehouse(spark, str(root)).read(GOLD, name).drop("geometry")
    assert_same_table(gold_df.toArrow(), expected(name).to_arrow_table())


def test_scorecard_is_exported_as_csv_and_geojson(root, source, expected):
    expected_table = expected(build.SCORECARD).to_arrow_table()
    csv_export = connect_duckdb(source).sql(
        f"FROM '{root}/exports/district_scorecard_csv/v-*/*.csv'"
    )
    assert_same_table(csv_export.to_arrow_table(), expected_table)

    features = [
        f
        for collection in read_json_lines(root / "exports/district_scorecard_geojson")
        for f in collection["features"]
    ]
    geometries = dict(
        connect_duckdb(source)
        .sql("SELECT c_ar::INT, geom_json FROM districts")
        .fetchall()
    )
    exported = {
        f["properties"]["arrondissement"]: (f["properties"], f["geometry"])
        for f in features
    }
    assert exported == {
        row["arrondissement"]: (row, json.loads(geometries[row["arrondissement"]]))
        for row in expected_table.to_pylist()
    }


def test_nested_profile_fields_match_scorecard(root, expected):
    rows_by_district = {
        row["arrondissement"]: row
        for row in expected(build.SCORECARD).to_arrow_table().to_pylist()
    }
    decimals = dict.fromkeys(["prix_m2_median", "revenu_median", "surface_verte_m2"], 0)
    decimals |= dict.fromkeys(["indice_pression_immo", "indice_gini"], 2)
    profiles = read_json_lines(root / "documents/district_profiles")
    assert sorted(profile["arrondissement"] for profile in profiles) == sorted(
        rows_by_district
    )
    assert len({profile["date_maj"] for profile in profiles}) == 1
    for profile in profiles:
        row = rows_by_district[profile["arrondissement"]]
        sections = {
            name: fields for name, fields in profile.items() if isinstance(fields, dict)
        }
        assert len(sections) == 6 and profile["surface_km2"] == round(
            row["surface_km2"], 2
        )
        for section, fields in sections.items():
            for name, value in fields.items():
                column = (
                    f"score_{name}"
                    if section == "scores"
                    else name.removesuffix("_bpe")
                )
                assert value == round(row[column], decimals.get(name, 1))


def test_catalog_reports_silver_row_counts(root, expected):
    row_counts = {
        name: row_count
        for layer, name, row_count in expected("rebuild_all_layers").fetchall()
        if layer == "silver"
    }
    catalog = read_json_lines(root / "documents/source_catalog")
    assert {entry["source"]: entry["nb_lignes"] for entry in catalog} == row_counts
    assert all(
        isinstance(entry[name], list)
        for entry in catalog
        for name in ("format", "tags")
    )


def test_missing_source_fails_build_before_writing(spark, tmp_path):
    with pytest.raises(SourceError, match="property_sales"):
        gold.rebuild_all_layers(spark, str(tmp_path), str(tmp_path / "out"))
    assert not (tmp_path / "out").exists()


def test_missing_column_is_reported_and_existing_table_is_preserved(
    spark, source, tmp_path
):
    output = str(tmp_path / "out")
    before = collect_sorted(silver.clean_sales(spark, source, output))
    sales = pq.read_table(f"{source}/property_sales.parquet").drop_columns("type_local")
    pq.write_table(sales, tmp_path / "property_sales.parquet")
    for job in (
        silver.clean_sales,
        gold.district_scorecard,
        gold.publish_serving_tables,
    ):
        with pytest.raises(
            SourceError, match="'property_sales' lacks the column.* type_local"
        ):
            job(spark, str(tmp_path), output)
    assert collect_sorted(Warehouse(spark, output).read("silver", "sales")) == before
    assert [layer_dir.name for layer_dir in (tmp_path / "out").iterdir()] == ["silver"]


def test_publishing_reads_and_spatially_joins_each_sale_once(
    spark, source, monkeypatch
):
    def with_sales_counter(df, counter):
        def count_rows(batches):
            for batch in batches:
                counter.add(len(batch))
                yield batch

        return (
            df.mapInArrow(count_rows, df.schema)
            if "valeur_fonciere" in df.columns
            else df
        )

    rows_read, rows_tagged = (spark.sparkContext.accumulator(0) for _ in range(2))
    read_table = RawTables.table
    tag_points = ZoneIndex.tag_points
    monkeypatch.setattr(
        RawTables, "table", lambda *a: with_sales_counter(read_table(*a), rows_read)
    )
    monkeypatch.setattr(
        ZoneIndex,
        "tag_points",
        lambda *a: with_sales_counter(tag_points(*a), rows_tagged),
    )
    gold.publish_serving_tables(spark, source)
    assert (
        rows_read.value == pq.read_metadata(f"{source}/property_sales.parquet").num_rows
    )
    assert [(rows_tagged.value,)] == collect_sorted(
        spark.sql("SELECT sum(nb_transactions) FROM gold_iris")
    )


def test_next_gold_build_includes_streamed_sales(spark, source, root, tmp_path):
    shutil.copytree(root / "silver", tmp_path / "out/silver")
    sales = pq.read_table(f"{source}/property_sales.parquet").to_pylist()
    for _ in range(2):
        append_raw_rows(tmp_path, "property_sales", sales)
        feeds.stream_monthly_prices(spark, str(tmp_path), str(tmp_path / "out"))
    path_args = ["--data", str(tmp_path), "--output", str(tmp_path / "out")]
    main(["build", *path_args, "--stages", "gold", "--sales", "delivered_sales"], spark)
    batch_df, streamed_df = (
        Warehouse(spark, str(path)).read(GOLD, build.SCORECARD)
        for path in (root, tmp_path / "out")
    )
    assert collect_sorted(streamed_df.select("nb_transactions")) == collect_sorted(
        batch_df.selectExpr("2 * nb_transactions")
    )


def test_query_on_raw_sales_does_not_replace_published_view(spark, source, tables):
    ServingTables(tables.tables)
    query = "WITH n AS (SELECT count(*) FROM dvf_transactions) SELECT '{x}', :district, * FROM n;"
    result_df = market.mean_price_by_year(spark, source, request=query)
    assert collect_sorted(result_df) == [("{x}", 11, tables[serving.SALES].count())]
    assert all("/serving/" in file for file in spark.table(serving.SALES).inputFiles())


def test_jobs_read_published_warehouse_without_raw_tables(
    spark, root, tmp_path, expected
):
    shutil.copytree(root / "serving", tmp_path / "serving")
    missing_dir = str(tmp_path / "no raw tables")
    job_kwargs = {"output_root": str(tmp_path)}
    for job in (
        market.price_stats,
        market.price_trend,
        market.rent_stats,
        district_jobs.compare_districts,
    ):
        actual = job(spark, missing_dir, **job_kwargs).toArrow()
        assert_same_table(actual, expected(job.__name__).to_arrow_table())
    for job in (
        district_jobs.score_pairs,
        district_jobs.district_boundaries,
        district_jobs.district_choropleth,
        blocks.block_choropleth,
        blocks.block_boundaries,
    ):
        assert not job(spark, missing_dir, **job_kwargs).isEmpty()


def test_named_requests_prune_partitions_and_report_unknown_name_or_missing_table(
    spark, root, tmp_path
):
    handler = RequestHandler(Warehouse(spark, str(root)))
    plan = physical_plan(handler.answer("rent_stats", district=15, year=2024))
    assert "PartitionFilters: [isnotnull(" in plan and "DataFilters: []" in plan
    assert handler.answer("district_choropleth", indicator="score_iau").count() == 20
    with pytest.raises(ValueError, match="'price_stat'"):
        handler.answer("price_stat")
    with pytest.raises(SourceError, match=serving.RENTS):
        RequestHandler(Warehouse(spark, str(tmp_path))).answer("rent_stats")


def test_request_results_are_sorted_by_district_and_year(spark, root, expected):
    handler = RequestHandler(Warehouse(spark, str(root)))
    for name in ("price_trend", "price_spread", "rent_trend", "district_year_detail"):
        rows = handler.answer(name).collect()
        assert_same_rows(rows, expected(name).fetchall())
        sort_keys = [(row.arrondissement or 999, row.annee or 9999) for row in rows]
        assert sort_keys == sorted(sort_keys)
    medians = handler.answer("median_price_by_district").collect()
    assert (
        medians == expected("median_price_by_district").order("1 NULLS LAST").fetchall()
    )


def test_answer_named_requests_returns_rows_for_each_request(spark, root, expected):
    rows = gold.answer_named_requests(spark, "no raw tables", str(root)).collect()
    responses = {row[:2]: list(map(json.loads, row.data)) for row in rows}
    assert len(responses) == len(rows) == 9 + 5 * 20
    assert all(row.nb_rows == len(row.data) for row in rows)
    for name in (
        "district_overview",
        "district_scores",
        "compare_districts",
        "price_stats",
    ):
        assert_same_rows(responses[name, None], expected(name).fetchall())
    for name in ("district_scorecard", "price_trend", "rent_stats"):
        assert_same_rows(
            responses[name, 15], expected(name).filter("arrondissement = 15").fetchall()
        )
    sort_keys = [
        (row["arrondissement"] or 999, row["annee"] or 9999)
        for row in responses["rent_stats", None]
    ]
    assert sort_keys == sorted(sort_keys)


def test_sql_parameters_are_bound_and_prune_partitions(tables, expected):
    by_year_df = tables.sql(prices.MEAN_PRICE_BY_YEAR, district=11)
    assert "PartitionFilters: [isnotnull(arrondissement" in physical_plan(by_year_df)
    assert_same_table(
        by_year_df.toArrow(), expected("mean_price_by_year").to_arrow_table()
    )
    # A sample SQL injection payload must be bound as a literal value.
    injection_df = tables.sql(
        "SELECT * FROM dvf_transactions WHERE type_local = :kind", kind="x' OR '1'='1"
    )
    assert injection_df.isEmpty()


def test_only_fixed_size_tables_are_cached(spark, tables, expected):
    cached = tables.cached()
    try:
        uncached_names = {
            name
            for name in serving.TABLES
            if "InMemoryRelation" not in physical_plan(cached[name])
        }
        assert uncached_names == {serving.SALES, serving.RENTS, serving.SOCIAL_HOUSING}
        assert "Coalesce" not in physical_plan(cached[serving.SALES])
        medians = prices.median_price_by_district(cached[serving.SALES])
        assert_same_table(
            medians.toArrow(), expected("median_price_by_district").to_arrow_table()
        )
    finally:
        spark.catalog.clearCache()
        ServingTables(tables.tables)


def test_filters_return_matching_subset_of_full_result(tables, expected):
    for name, filtered_df, condition in (
        (
            "price_stats",
            prices.price_stats(tables[serving.SALES], 15, kind="Appartement"),
            "type_local = 'Appartement'",
        ),
        ("price_trend", prices.price_trend(tables[serving.SALES], 15), "true"),
        (
            "rent_stats",
            rents.rent_stats(tables[serving.RENTS], 15, lease="meublé"),
            "type_location = 'meublé'",
        ),
    ):
        assert_same_rows(
            filtered_df.collect(),
            expected(name).filter(f"arrondissement = 15 AND {condition}").fetchall(),
        )
    trend_df = prices.price_trend(tables[serving.SALES], 15).drop("arrondissement")
    assert collect_sorted(
        prices.weighted_price_trend(tables[serving.SALES], 15)
    ) == collect_sorted(trend_df)


def test_district_lookups_and_pairs(tables, expected):
    scorecard_df = tables[serving.SCORECARD]
    assert [
        row[0] for row in districts.district_overview(scorecard_df).collect()
    ] == list(range(1, 21))
    assert [
        districts.district_detail(scorecard_df, district).count()
        for district in (6, 99)
    ] == [1, 0]
    assert_same_table(
        scorecard.score_breakdown(scorecard_df).toArrow(),
        expected("district_scores").to_arrow_table(),
    )

    pair_rows = [
        row for row in expected("compare_districts").fetchall() if row[:2] == (6, 19)
    ]
    assert_same_rows(
        districts.compare_districts(scorecard_df, (19, 6)).collect(), pair_rows
    )
    scores = [row[:5] for row in pair_rows if row[2].startswith("score_")]
    assert_same_rows(
        districts.score_pairs(scorecard_df, (6, 19))
        .drop("axis_no", "subject")
        .collect(),
        scores,
    )
    assert districts.compare_districts(scorecard_df, (6, 6)).isEmpty()
    assert districts.compare_districts(scorecard_df, (6, 99)).isEmpty()


def test_serving_tables_preserve_geometries(tables, source):
    for name in (serving.DISTRICTS, serving.BLOCKS, serving.BLOCK_PRICES):
        assert collect_sorted(
            tables[name].select("geometry.srid").dropna().distinct()
        ) == [(4326,)]
    boundaries = {
        district: json.loads(geojson)
        for district, _, geojson in maps.district_boundaries(
            tables[serving.DISTRICTS]
        ).collect()
    }
    raw_rows = (
        connect_duckdb(source)
        .sql("SELECT c_ar::INT, geom_json FROM districts")
        .fetchall()
    )
    assert boundaries == {
        district: json.loads(geojson) for district, geojson in raw_rows
    }
    price_list = maps.block_price_list(tables[serving.BLOCK_PRICES])
    assert price_list.count() == tables[serving.BLOCKS].count()


def color_class(value, values):
    return min(int((value - min(values)) / (max(values) - min(values)) * 7), 6)


def test_district_maps(spark, source, tmp_path, expected):
    rows = district_jobs.district_choropleth(spark, source, str(tmp_path)).collect()
    scorecard_pdf = expected(build.SCORECARD).df().set_index("arrondissement")
    assert len(rows) == 9 * len(scorecard_pdf)
    for row in rows:
        values = scorecard_pdf[row.indicator]
        assert row[3:7] == (
            values[row.arrondissement],
            min(values),
            max(values),
            color_class(row.valeur, values),
        )
        (collection,) = read_json_lines(
            *tmp_path.glob(f"exports/district_choropleth/v-*/indicator={row.indicator}")
        )
        feature = json.loads(row.feature_json)
        assert feature == collection["features"][row.arrondissement - 1]
        assert feature["properties"] == {
            "arrondissement": row.arrondissement,
            "nom": row.nom,
            row.indicator: row.valeur,
        }
    with pytest.raises(ValueError, match="nb_arbres"):
        district_jobs.district_choropleth(spark, source, indicator="nb_arbres")


def test_block_maps(spark, source, tmp_path, expected):
    boundaries = {
        row.code_iris: row for row in blocks.block_boundaries(spark, source).collect()
    }
    vertices = (
        expected("block_vertices").order("ring_no, vertex_no").df().groupby("code_iris")
    )
    for code, row in boundaries.items():
        geometry = json.loads(row.feature_json)["geometry"]
        assert (geometry and geometry["type"]) == row.geom_type and bool(geometry) == (
            code in vertices.groups
        )
        if geometry:
            coords = geometry["coordinates"]
            polygons = [coords] if row.geom_type == "Polygon" else coords
            flat_coords = [
                n
                for polygon in polygons
                for ring in polygon
                for vertex in ring
                for n in vertex
            ]
            assert flat_coords == pytest.approx(
                vertices.get_group(code)[["longitude", "latitude"]].to_numpy().ravel(),
                abs=1e-9,
            )
    district_rows = blocks.block_boundaries(spark, source, district=6).collect()
    assert district_rows and {row.code_iris for row in district_rows} == {
        c for c, row in boundaries.items() if row.arrondissement == 6
    }

    price_rows = blocks.block_choropleth(spark, source, str(tmp_path)).collect()
    values = [row.prix_m2_median for row in price_rows]
    assert all(
        row.color_class == color_class(row.prix_m2_median, values) for row in price_rows
    )
    (export_dir,) = Warehouse(spark, str(tmp_path)).exports()
    exported = [
        f
        for collection in read_json_lines(tmp_path / "exports" / export_dir)
        for f in collection["features"]
    ]
    assert sorted(map(str, exported)) == sorted(
        str(json.loads(row.feature_json)) for row in price_rows
    )


def test_profile_lists_every_stored_column(spark, source):
    expected_rows = []
    for name in SCHEMAS:
        table = pq.read_table(f"{source}/{name}.parquet")
        for position, column in enumerate(table.column_names, start=1):
            null_count = sum(table[column].is_null(nan_is_null=True).to_pylist())
            expected_rows.append(
                (name, column, position, table.num_columns, table.num_rows, null_count)
            )
    assert_same_rows(quality.profile_sources(spark, source).collect(), expected_rows)


def test_cli_jobs_run_sql_request_and_collect_commands(
    spark, source, root, tmp_path, capsys
):
    main(["jobs"])
    assert "district_scorecard" in capsys.readouterr().out

    def run_and_load(name, *argv):
        main([*argv, "--save", str(tmp_path / name)], spark)
        return spark.read.parquet(str(tmp_path / name))

    trend_df = run_and_load(
        "trend", "run", "price_trend", "--data", source, "--set", "district=15"
    )
    assert collect_sorted(trend_df.select("arrondissement").distinct()) == [(15,)]
    query = "SELECT code_insee FROM geo_arrondissements WHERE arrondissement = :n"
    result_df = run_and_load(
        "code", "sql", query, "--output", str(root), "--set", "n=6"
    )
    assert collect_sorted(result_df) == [("75106",)]
    radar_df = run_and_load(
        "radar", "request", "score_pairs", "--output", str(root), "--set", "pair=[19,6]"
    )
    assert collect_sorted(radar_df.select("arrondissement_1", "axis_no")) == [
        (6, n) for n in (1, 2, 3, 4)
    ]

    # Two mock responses: valid JSON and an HTML error page.
    (tmp_path / "responses/air").mkdir(parents=True)
    (tmp_path / "responses/air/1.json").write_text('{"results": [{"no2": 38}, {}]}')
    (tmp_path / "responses/air/2.json").write_text("<html>busy</html>")
    counts_df = run_and_load(
        "counts",
        "collect",
        "--responses",
        str(tmp_path / "responses"),
        "--output",
        str(tmp_path),
    )
    assert collect_sorted(counts_df) == [
        ("air", 1, 1, 2),
        ("bikes", 0, 0, 0),
        ("counters", 0, 0, 0),
    ]


def test_cli_exits_with_descriptive_errors(spark, tmp_path, capsys):
    path_args = ["--data", str(tmp_path), "--output", str(tmp_path)]
    for argv, message in (
        (["run", "rental_yield", *path_args], "output_root"),
        (["build", *path_args, "--stages", "gold"], "missing or half-written"),
    ):
        with pytest.raises(SystemExit):
            main(argv, spark)
        assert message in capsys.readouterr().err
