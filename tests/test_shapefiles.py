import datetime
import random
import struct
import time
import tracemalloc

import numpy as np
import pyarrow as pa
import pytest
from py4j.protocol import Py4JJavaError
from pyspark import TaskContext
from pyspark.errors import PySparkException

from junctura.functions.geometry import POINT_TYPE, POLYGON_TYPE
from junctura.plans.boundaries import boundary_ingest, layer_harmonize
from junctura.plans.feed import shapefile_export
from junctura.sources import shapefiles
from junctura.sources.files import HadoopFileSystem
from junctura.sources.shapefiles import (
    ShapefileSink,
    decode_boundary_folder,
    read_points,
)
from junctura.sources.tables import SchemaError
from junctura.sources.warehouse import Warehouse
from tests.brute_force.boundaries import parse_shapefile_records
from tests.compare import assert_same_rows, collect_rows
from tests.frames import box, frame
from tests.odd_town import encode_polygon_shapefile, random_rings


def make_numbered_points(spark, count, n_partitions=1):
    return spark.range(0, count, 1, n_partitions).selectExpr(
        "struct(double(id) AS x, 0D AS y) AS geom", "id"
    )


def test_point_shapefiles_are_valid_and_round_trip(spark, tmp_path):
    output_dir = tmp_path / "with space"
    texts = [" kept", "", None, "é" * 126 + "𠮷", "padded  ", *map(str, range(40))]
    rows = [
        ((n + 0.25, -n / 3) if n != 1 else None, text, -n if n != 2 else None)
        for n, text in enumerate(texts)
    ]
    points_df = frame(
        spark, f"geom {POINT_TYPE}, Name string, N_COORD int", rows
    ).repartition(2)
    ShapefileSink(spark, str(output_dir)).write(points_df, file_bytes=600)

    stems = {path.stem for path in output_dir.iterdir()}
    assert len(stems) > 2
    assert {p.name for p in output_dir.iterdir()} == {
        f"{s}.{ext}" for s in stems for ext in ("shp", "shx", "dbf", "prj", "cpg")
    }
    records = []
    for stem in stems:
        shp, shx, dbf, prj = (
            (output_dir / f"{stem}.{ext}").read_bytes()
            for ext in ("shp", "shx", "dbf", "prj")
        )
        assert b'AUTHORITY["EPSG","2913"]' in prj
        assert max(len(shp), len(dbf)) <= 600
        assert [2 * int.from_bytes(content[24:28]) for content in (shp, shx)] == [
            len(shp),
            len(shx),
        ]
        for record_number, (offset, n_words) in enumerate(
            struct.iter_unpack(">2i", shx[100:]), 1
        ):
            assert struct.unpack_from(">2i", shp, 2 * offset) == (
                record_number,
                n_words,
            )
        records += parse_shapefile_records(shp, dbf)
    assert all(list(fields) == ["Name", "N_COORD"] for _, fields, _ in records)
    assert {shape or None for _, _, shape in records} == {row[0] for row in rows}

    actual_df = read_points(
        spark, str(output_dir), {"Name": "string", "N_COORD": "int"}
    )
    expected_texts = [" kept", None, None, "é" * 126, "padded", *texts[5:]]
    expected = [
        (*(point or (None, None)), text, n)
        for (point, _, n), text in zip(rows, expected_texts)
    ]
    assert_same_rows(actual_df.selectExpr("geom.*", "Name", "N_COORD"), expected)
    with pytest.raises(FileExistsError):
        ShapefileSink(spark, str(output_dir))


def test_failed_task_attempt_leaves_no_orphaned_shapefiles(spark, tmp_path):
    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            for _ in range(600):
                if any(tmp_path.glob("*/*.shp")):
                    (tmp_path / "lost").touch()
                    raise OSError("lost")
                time.sleep(0.1)

    points_df = make_numbered_points(spark, 60_000)
    ShapefileSink(spark, str(tmp_path)).write(
        points_df.mapInArrow(fail_first_attempt, points_df.schema), file_bytes=2**18
    )
    assert {path.name[:4] for path in tmp_path.iterdir()} == {"part", "lost"}
    actual_df = read_points(spark, str(tmp_path), {"id": "bigint"}, split_bytes=100_000)
    assert sorted(collect_rows(actual_df.select("id"))) == list(zip(range(60_000)))


def test_polygon_shapefiles_have_clockwise_outer_rings(spark, tmp_path):
    outer = box(0, 0, 9, 9)
    hole = box(1, 1, 2, 2)[::-1]
    ShapefileSink(spark, str(tmp_path)).write(
        frame(spark, f"name string, geom {POLYGON_TYPE}", [("a", [outer, hole])])
    )
    shp, dbf = ((tmp_path / f"part-00000.{ext}").read_bytes() for ext in ("shp", "dbf"))
    assert parse_shapefile_records(shp, dbf) == [
        (1, {"name": "a"}, [outer[::-1], hole[::-1]])
    ]
    assert struct.unpack_from("<4d", shp, 36) == (0, 0, 9, 9)


def test_directory_ingest_loads_valid_files_and_quarantines_invalid_files(
    spark, tmp_path
):
    shp, dbf = encode_polygon_shapefile(
        "CITYNAME",
        [("Gone", [box(0, 0, 1, 1)]), ("Ash", [box(0, 0, 3, 2)])],
        deleted={1},
    )
    other_shp, other_dbf = encode_polygon_shapefile("OTHER", [("x", [])])
    # All shapefiles except the first are intentionally invalid.
    files = {
        "a.shp": shp,
        "a.DBF": dbf,
        "b.shp": shp[:-8],
        "b.dbf": dbf,
        "c.dbf": dbf,
        "d.shp": shp,
        "d.dbf": other_dbf,
    }
    files |= {
        "e.shp": b"no shapefile" * 20,
        "e.dbf": dbf,
        "f.shp": other_shp,
        "f.dbf": other_dbf,
    }
    files |= {
        "deeper/g.shp": shp,
        "deeper/g.dbf": dbf,
        "../parks/h.shp": shp,
        "../parks/h.dbf": dbf,
    }
    for name, content in files.items():
        (tmp_path / "in" / "city_a" / name).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / "in" / "city_a" / name).write_bytes(content)

    loaded_df = boundary_ingest(
        spark, f"{tmp_path}/in", tmp_path / "out", folder_srids={"city_a": 2913}
    )
    assert_same_rows(
        loaded_df.drop("file_id"),
        [(2, "city_a", "Ash", 1, 5, 6.0), (1, "city_a", "", 0, 0, 0.0)],
    )
    warehouse = Warehouse(spark, tmp_path / "out")
    reasons = [
        "shp is cut off",
        "shp is missing",
        "record counts differ",
        "shp is unreadable",
    ]
    reasons += ["layer is not declared"] * 2
    assert_same_rows(
        warehouse.read("quarantined_deliveries").selectExpr("right(stem, 1)", "reason"),
        list(zip("bcdegh", reasons)),
    )
    assert collect_rows(warehouse.read("unlabelled_deliveries").select("reason")) == [
        ("label field CITYNAME is missing",)
    ]


def test_decodes_text_using_cpg_encoding(spark, tmp_path):
    encodings = {
        "1252": "cp1252",
        "ANSI 1252\r\n": "cp1252",
        "88591": "latin-1",
        "ISO-8859-15": "iso8859-15",
    }
    encodings |= {"OEM 850": "cp850", "\ufeffUTF-8": "utf-8", "65001": "utf-8"}
    # Synthetic cases: unusable encoding names, followed by a file that does not match its declared encoding.
    encodings |= {
        "": "utf-8",
        "System": "utf-8",
        "UTF-16": "utf-8",
        "hex": "utf-8",
        "ASCII": "cp1252",
    }
    shp, dbf = encode_polygon_shapefile("CITYNAME", [("########", [box(0, 0, 1, 1)])])
    (tmp_path / "city_a").mkdir()
    (tmp_path / "city_a" / "stray.cpg").write_text("1252")
    for number, (cpg_text, codec) in enumerate(encodings.items()):
        contents = (
            shp,
            dbf.replace(b"########", "Cañón".encode(codec).ljust(8)),
            cpg_text.encode(),
        )
        for ext, content in zip(("shp", "dbf", "cpg"), contents):
            (tmp_path / "city_a" / f"{number}.{ext}").write_bytes(content)

    result = decode_boundary_folder(spark, str(tmp_path), {"city_a": 2913})
    assert collect_rows(result.records.select("label")) == [("Cañón",)] * (
        len(encodings) - 1
    )
    assert collect_rows(result.broken.selectExpr("right(stem, 2)", "reason")) == [
        ("11", "dbf is unreadable")
    ]


def build_shx_index(shp):
    entries, offset = [], 100
    while offset < len(shp):
        entries.append(struct.pack(">i", offset // 2) + shp[offset + 4 : offset + 8])
        offset += 8 + 2 * int.from_bytes(shp[offset + 4 : offset + 8])
    return shp[:100] + b"".join(entries)


def make_large_layer():
    rng = random.Random(3)
    records = [
        (f"n{n}", random_rings(rng, (0.0, 0.0)) * rng.choice([0, 1, 1, 40]))
        for n in range(400)
    ]
    shp, dbf = encode_polygon_shapefile("CITYNAME", records, deleted=range(7, 400, 50))
    return shp, dbf, build_shx_index(shp)


class ByteCountingFile(pa.BufferReader):
    n_bytes = 0

    def read_at(self, n_bytes, offset):
        self.n_bytes += n_bytes
        return super().read_at(n_bytes, offset)


# All index variants except the first are intentionally missing or corrupt.
SHX_VARIANTS = {
    "sound": lambda shx: shx,
    "missing": lambda shx: None,
    "empty": lambda shx: b"",
    "cut off": lambda shx: shx[:1003],
    "one short": lambda shx: shx[:100] + shx[108:],
    "noise": lambda shx: random.Random(1).randbytes(len(shx)),
}


def renumber_records(shp, numbering_fn):
    renumbered = bytearray(shp)
    for record_number, (offset, _) in enumerate(
        struct.iter_unpack(">2i", build_shx_index(shp)[100:]), 1
    ):
        struct.pack_into(">i", renumbered, 2 * offset, numbering_fn(record_number))
    return bytes(renumbered)


# These record numbering schemes are intentionally invalid.
NUMBERING_SCHEMES = {
    "from zero": lambda n: n - 1,
    "all zero": lambda n: 0,
    "with gaps": lambda n: n + n // 50,
    "starting again": lambda n: (n - 1) % 150 + 1,
}


def test_large_file_is_read_in_splits_and_fully_quarantined_if_corrupt(spark, tmp_path):
    shp, dbf, shx = make_large_layer()
    offsets = [2 * offset for offset, _ in struct.iter_unpack(">2i", shx[100:])]
    # Each intentional corruption is confined to a single input split.
    merged_records_shp = (
        shp[: offsets[90] + 4]
        + struct.pack(">i", (offsets[92] - offsets[90] - 8) // 2)
        + shp[offsets[90] + 8 :]
    )
    file_sets = {
        "indexed": (shp, dbf, shx),
        "unindexed": (shp, dbf),
        "lines": (shp[: offsets[300] + 8] + b"\3" + shp[offsets[300] + 9 :], dbf, shx),
        "swallowed": (merged_records_shp, dbf, shx),
        "latin": (shp, dbf.replace(b"n399", b"n\xe999"), shx),
    }
    (tmp_path / "city_a").mkdir()
    for stem, contents in file_sets.items():
        for ext, content in zip(("shp", "dbf", "shx"), contents):
            (tmp_path / "city_a" / f"{stem}.{ext}").write_bytes(content)

    indexed_df = shapefiles.read_shapefiles(
        spark,
        f"{tmp_path}/city_a/indexed.shp",
        {"geom": POLYGON_TYPE},
        split_bytes=60_000,
    )
    assert indexed_df.selectExpr("spark_partition_id()").distinct().count() > 5
    unsplit_result = decode_boundary_folder(spark, str(tmp_path), {"city_a": 2913})
    split_result = decode_boundary_folder(
        spark, str(tmp_path), {"city_a": 2913}, split_bytes=60_000
    )
    assert (
        split_result.records.count() == 2 * 392
        and split_result.records.exceptAll(unsplit_result.records).isEmpty()
    )
    reasons = [
        ("lines", "shp is unreadable"),
        ("swallowed", "record counts differ"),
        ("latin", "dbf is unreadable"),
    ]
    for result in (unsplit_result, split_result):
        assert_same_rows(
            result.broken.selectExpr("substring_index(stem, '/', -1)", "reason"),
            reasons,
        )
    with pytest.raises(PySparkException, match="lines: shp is unreadable"):
        shapefiles.read_shapefiles(
            spark, f"{tmp_path}/city_a/lines.shp", {"geom": POLYGON_TYPE}
        ).collect()


def test_data_source_appends_infers_schema_and_rejects_overwrite(spark, tmp_path):
    shapefiles.register(spark)
    points_df = make_numbered_points(spark, 5, 2).selectExpr("*", "string(id) AS name")
    for _ in range(2):
        points_df.write.format("shapefile").mode("append").save(str(tmp_path))
    actual_df = spark.read.format("shapefile").load(str(tmp_path))
    assert actual_df.dtypes == points_df.dtypes and sorted(
        actual_df.collect()
    ) == sorted(2 * points_df.collect())
    with pytest.raises(PySparkException, match="only ever added"):
        points_df.write.format("shapefile").mode("overwrite").save(str(tmp_path))
    assert sorted(path.name for path in tmp_path.glob("*.shp")) == [
        f"part-0000{n}.shp" for n in range(4)
    ]


def test_sink_rejects_unsupported_columns_and_writes_no_files_for_empty_input(
    spark, tmp_path
):
    sink = ShapefileSink(spark, str(tmp_path))
    with pytest.raises(SchemaError, match="'ratio', 'far_too_long'"):
        sink.write(
            make_numbered_points(spark, 1).selectExpr(
                "*", "0.5D AS ratio", "1 AS far_too_long"
            )
        )
    sink.write(make_numbered_points(spark, 0))
    assert (
        not any(tmp_path.iterdir())
        and read_points(spark, str(tmp_path), {"id": "bigint"}).isEmpty()
    )


@pytest.mark.parametrize("before_a_shuffle", [False, True])
def test_failed_write_leaves_no_partial_output(spark, tmp_path, before_a_shuffle):
    points_df = make_numbered_points(spark, 90_000, 3).filter(
        "IF(id = 89999, raise_error('lost'), true)"
    )
    sink = ShapefileSink(spark, str(tmp_path))
    with pytest.raises((PySparkException, Py4JJavaError), match="lost"):
        sink.write(
            points_df.repartition(2) if before_a_shuffle else points_df,
            file_bytes=2**17,
        )
    assert not any(tmp_path.iterdir())


@pytest.mark.parametrize("seen_by_tasks", ["unknown://host{}", "file:///elsewhere{}"])
def test_rejects_path_inaccessible_to_executors_before_reading_input(
    spark, tmp_path, monkeypatch, seen_by_tasks
):
    monkeypatch.setattr(
        HadoopFileSystem, "uri", lambda _, path: seen_by_tasks.format(path)
    )
    with pytest.raises(OSError, match="tasks cannot write shapefiles"):
        shapefile_export(spark, f"{tmp_path}/no inputs", tmp_path)
    assert not [path for path in tmp_path.rglob("*") if path.name != "_drafts"]
