"""Tests for auditing CSV downloads before ingestion. All files and their defects are synthetic."""

import csv
import gzip
import io
import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from citygrain import ingest
from citygrain.cli import main
from citygrain.errors import SourceError
from citygrain.sources.csv_audit import audit_delimited
from citygrain.sources.raw import RawTables
from tests.support import assert_same_rows, session_conf

LAYOUT = ingest.Layout(
    "street string, price double, rooms int", {"Prix (€)": "price"}, ";"
)


def run_audit(spark, folder):
    findings_df = audit_delimited(spark, str(folder), LAYOUT.types, LAYOUT.sep)
    return findings_df.withColumn("path", F.substring_index("path", "/", -1)).collect()


def test_findings_match_injected_defects_across_splits(spark, tmp_path):
    rng = random.Random(3)
    stream = io.StringIO()
    expected_findings = defaultdict(list)
    column_cases = {
        "rooms": (
            ["", "3", "4.0", "1e1"],
            "unreadable_value",
            ["3.5", "NA", "3000000000"],
        ),
        "street": (["", "NA", 'a;"b"\nc'], "garbled_text", ["all�e"]),
        "Prix (€)": (
            ["", "12", " -0.5 "],
            "unreadable_value",
            ["12,5", "nan", "Infinity"],
        ),
    }
    writer = csv.writer(stream, delimiter=";")
    writer.writerow(column_cases)
    for number in range(1, 1_501):
        record, width = [], rng.choice([2, 3, 3, 3, 3, 4])
        for header, (valid, finding, invalid) in list(column_cases.items())[:width]:
            record.append(rng.choice(invalid if rng.random() < 0.05 else valid))
            if record[-1] in invalid:
                expected_findings[finding, header].append((number, record[-1]))
        writer.writerow([*record, "surplus"][:width])
        expected_findings["record", None].append((number, None))
        if width != 3:
            expected_findings[
                "short_record" if width < 3 else "long_record", None
            ].append((number, None))
    (tmp_path / "plain.csv").write_bytes(stream.getvalue().encode())
    (tmp_path / "packed.csv.gz").write_bytes(gzip.compress(stream.getvalue().encode()))

    expected = [
        (file_name, *finding_key, len(occurrences), *occurrences[0])
        for file_name in ("plain.csv", "packed.csv.gz")
        for finding_key, occurrences in expected_findings.items()
    ]
    with session_conf(spark, {"spark.sql.files.maxPartitionBytes": 900}):
        assert_same_rows(run_audit(spark, tmp_path), expected)


def test_each_file_is_audited_against_its_own_header(spark, tmp_path):
    (tmp_path / "bare.csv").write_text("rooms;street;Prix (€)\n", encoding="utf-8")
    (tmp_path / "empty.csv").write_text("")
    (tmp_path / "old.csv").write_bytes(
        b"rooms;street;rooms;;note\n2;all\xe9e;NA;;\n" + b"x" * 999
    )
    assert_same_rows(
        run_audit(spark, tmp_path),
        [
            ("bare.csv", "record", None, 0, None, None),
            ("old.csv", "record", None, 2, 1, None),
            ("old.csv", "missing_header", "Prix (€)", 1, 0, None),
            ("old.csv", "repeated_header", "rooms", 1, 0, None),
            ("old.csv", "unused_header", None, 1, 0, None),
            ("old.csv", "unused_header", "note", 1, 0, None),
            ("old.csv", "garbled_text", "street", 1, 1, "all�e"),
            ("old.csv", "short_record", None, 1, 2, None),
            ("old.csv", "unreadable_value", "rooms", 1, 2, "x" * 200),
        ],
    )


def test_download_exceeding_error_tolerance_leaves_table_unchanged(spark, tmp_path):
    def write_download(name, *eastings):
        folder = tmp_path / name / "facilities"
        folder.mkdir(parents=True)
        lines = [
            ";".join(ingest.HEADERS["facilities"]),
            *(f"a;;;;;{x};" for x in eastings),
        ]
        (folder / "export.csv").write_text("\n".join(lines), encoding="utf-8")
        return str(folder.parent)

    raw = RawTables(spark, str(tmp_path / "raw"))
    ingest.ingest(
        write_download("points", "1.5", "2.5", "3", "NA"),
        raw,
        ["facilities"],
        tolerance=0.25,
    )
    version = raw.version("facilities")
    invalid_dir = write_download("commas", "3", "1,5", "2,5", "NA")
    with pytest.raises(
        SourceError, match="unreadable_value under .* 75.0% .* record 2 of"
    ):
        ingest.ingest(invalid_dir, raw, ["facilities"], tolerance=0.25)
    assert (
        raw.version("facilities") == version
        and ingest.count_loads(raw, "facilities") == 1
    )

    main(
        ["audit", "--downloads", invalid_dir, "--save", str(tmp_path / "report")], spark
    )
    report_df = spark.read.parquet(str(tmp_path / "report")).select(
        "finding", "nb_found", "example"
    )
    assert_same_rows(
        report_df.collect(), [("record", 4, None), ("unreadable_value", 3, "1,5")]
    )
    with pytest.raises(SourceError, match="no folder of any register"):
        ingest.audit_downloads(spark, str(tmp_path))
