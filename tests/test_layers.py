"""Test byte-range reads of shapefile layers. All files are synthetic, and some are deliberately corrupted."""

from __future__ import annotations

import io
import json
import struct

import pytest

from fenscope.plans import ingest
from fenscope.sources import dbase, layers
from fenscope.sources.shapefiles import read_polygon_layers
from fenscope.sources.store import Store
from fenscope.sources.tables import read_files
from tests.builders import (
    append_rows,
    make_irregular_ring,
    make_box,
    collect_sorted_rows,
    parse_utc,
)
from tests.file_builders import (
    make_attribute_table,
    write_files,
    make_shape_index,
    make_shapefile,
)

FIELDS = [("Id", "N", 6), ("Name", "C", 14), ("Área", "F", 9)]
FEATURES = [
    (
        None
        if n % 17 == 0
        else [make_irregular_ring(n, n, 1, 3 + n % 9, n), make_box(0, 0, 1, 1)][
            : 1 + n % 2
        ]
    )
    for n in range(200)
]
SHP_BYTES = make_shapefile(FEATURES)
SHX_BYTES = make_shape_index(SHP_BYTES)
DBF_BYTES = make_attribute_table(
    FIELDS, [(str(n), f"cell {n}", "") for n in range(1, 201)]
)


def _modify_index_entries(index: bytes, transform) -> bytes:
    entries = transform(list(struct.iter_unpack(">ii", index[100:])))
    return index[:100] + b"".join(struct.pack(">ii", *entry) for entry in entries)


INDEX_VARIANTS = {
    "sound": SHX_BYTES,
    "cut_off": SHX_BYTES[:900],
    "ragged": SHX_BYTES[:-3],
    "shifted": _modify_index_entries(
        SHX_BYTES,
        lambda entries: [(offset + 2, length - 2) for offset, length in entries],
    ),
    "entry_lost": _modify_index_entries(
        SHX_BYTES, lambda entries: entries[:40] + entries[41:]
    ),
    "entry_doubled": _modify_index_entries(
        SHX_BYTES, lambda entries: entries[:41] + entries[40:]
    ),
    "reversed": _modify_index_entries(SHX_BYTES, lambda entries: entries[::-1]),
    "of_another_layer": make_shape_index(make_shapefile(FEATURES[::-1])),
}


def _read_partition_batches(folder, split_bytes, **options):
    reader = layers.LayerSource(
        {"folder": f"file:{folder}/", "split_bytes": str(split_bytes), **options}
    ).reader(None)
    return [list(reader.read(partition)) for partition in reader.partitions()]


def _read_partition_rows(*args, **options):
    return [
        [row for batch in partition for row in batch.to_pylist()]
        for partition in _read_partition_batches(*args, **options)
    ]


def test_large_layer_is_split_evenly_and_small_layers_share_a_partition(tmp_path):
    small_files = {
        f"small/{n}.shp": make_shapefile([[make_box(0, 0, 1, n)]]) for n in range(1, 6)
    }
    write_files(
        tmp_path,
        {
            "big.shp": SHP_BYTES,
            "big.shx": SHX_BYTES,
            "big.dbf": DBF_BYTES,
            **small_files,
        },
    )
    *split_partitions, packed_partition = _read_partition_rows(tmp_path, 4096)
    assert (
        len(split_partitions) >= 10
        and max(map(len, split_partitions)) < 25
        and len(packed_partition) == 5
    )
    rows = [row for partition in split_partitions for row in partition]
    assert [
        (row["feature_id"], row["attributes"][0]["text_value"]) for row in rows
    ] == [(n, str(n)) for n in range(1, 201)]


def test_layer_without_index_is_split_across_partitions(tmp_path):
    write_files(tmp_path, {"big.shp": SHP_BYTES, "big.dbf": DBF_BYTES})
    ((ranges_row,),) = _read_partition_rows(tmp_path, 4096, find_ranges='["big.shp"]')
    partitions = _read_partition_rows(
        tmp_path, 4096, ranges=json.dumps({"big.shp": ranges_row["ranges"]})
    )
    assert len(partitions) >= 10 and max(map(len, partitions)) < 25
    assert [
        row["attributes"][1]["text_value"]
        for partition in partitions
        for row in partition
    ] == [f"cell {n}" for n in range(1, 201)]


def test_batch_size_is_bounded(tmp_path, monkeypatch):
    monkeypatch.setattr(layers, "_BATCH_BYTES", 2048)
    (batches,) = _read_partition_batches(
        write_files(tmp_path, {"big.shp": SHP_BYTES, "big.dbf": DBF_BYTES}), 1 << 20
    )
    assert max(batch.num_rows for batch in batches) < 10
    assert [
        row["attributes"][0]["text_value"]
        for batch in batches
        for row in batch.to_pylist()
    ] == [*map(str, range(1, 201))]


def test_missing_or_corrupt_index_does_not_affect_results(spark, tmp_path):
    wrong_type_shp = bytearray(SHP_BYTES)
    duplicate_id_shp = bytearray(SHP_BYTES)
    record_offset = 2 * struct.unpack_from(">i", SHX_BYTES, 100 + 8 * 150)[0]
    wrong_type_shp[record_offset + 8] = 3
    duplicate_id_shp[record_offset : record_offset + 4] = struct.pack(">i", 2)
    files = {
        "no index.shp": SHP_BYTES,
        "no index.dbf": DBF_BYTES,
        "no index.prj": 'GEOGCS["é"]'.encode(),
        "lost.prj": b"?",
    }
    for name, index in INDEX_VARIANTS.items():
        files |= {
            f"a b/{name}.shp": SHP_BYTES,
            f"a b/{name}.shx": index,
            f"a b/{name}.dbf": DBF_BYTES,
        }
    for name, shp_bytes in {
        "broken": wrong_type_shp,
        "twice": duplicate_id_shp,
        "short": SHP_BYTES[:-9],
        "lines": make_shapefile(FEATURES, 3),
    }.items():
        files |= {f"{name}.shp": bytes(shp_bytes), f"{name}.shx": SHX_BYTES}
    folder = write_files(tmp_path / "100% new", files)

    result = layers.read_layers(spark, folder, split_bytes=16_000)
    expected_features_df, expected_rejected_df = read_polygon_layers(
        read_files(spark, folder, "shape_files")
    )
    rows = result.features.collect()
    assert sorted(tuple(row)[:5] for row in rows) == collect_sorted_rows(
        expected_features_df
    )
    assert len(rows) == 200 * (len(INDEX_VARIANTS) + 1)
    assert all(row.attributes[0].number_value == row.feature_id for row in rows)
    assert (
        collect_sorted_rows(result.rejected)
        == collect_sorted_rows(expected_rejected_df)
        == [
            ("broken.shp", "malformed"),
            ("lines.shp", "not_polygon"),
            ("lost.shp", "missing_shp"),
            ("short.shp", "cut_off"),
            ("twice.shp", "malformed"),
        ]
    )
    assert result.unusable_tables.isEmpty()


def test_geometry_is_independent_of_split_size(spark, tmp_path):
    folder = write_files(
        tmp_path,
        {
            "big.shp": SHP_BYTES,
            "big.shx": SHX_BYTES,
            "big.prj": b"GEOGCS[]",
            "short.shp": SHP_BYTES[:50],
        },
    )
    unsplit_dfs, split_dfs = (
        layers.read_geometry(spark, folder, split_bytes)
        for split_bytes in (len(SHP_BYTES), 16_000)
    )
    assert [(df.dtypes, collect_sorted_rows(df)) for df in split_dfs] == [
        (df.dtypes, collect_sorted_rows(df)) for df in unsplit_dfs
    ]


def test_reads_attributes_from_binary_rows_and_reports_invalid_files(spark, tmp_path):
    records = [
        ("7", " Peñón  ", "-1.5e3"),
        None,
        ("*****", "12", "NaN"),
        ("", "", "1e999"),
    ]
    files = {
        "../up/a.shp": make_shapefile(
            [[make_box(0, 0, 1, 1)], [make_box(0, 0, 2, 2)], None, None]
        ),
        "../up/a.dbf": make_attribute_table(FIELDS, records, "utf-8"),
        "../up/a.cpg": b"UTF-8\r\n",
        "b.shp": make_shapefile([[make_box(0, 0, 1, 1)]]),
        "b.dbf": DBF_BYTES,
        "c.shp": make_shapefile([]),
        "d.shp": b"",
        "notes.txt": b"not a layer",
    }
    file_rows = [
        {"file_path": path, "modified_ts": parse_utc("2025-01-01"), "file_bytes": data}
        for path, data in files.items()
    ]
    store = Store(spark, str(tmp_path / "out"))
    result_df = ingest.read_layer_attributes(
        spark, append_rows(tmp_path / "data", shape_files=file_rows), store.folder
    )
    null_attributes = (None,) * 5
    assert collect_sorted_rows(result_df) == [
        ("../up/a.shp", 1, 5, 1, "Id", "N", "7", 7.0),
        ("../up/a.shp", 1, 5, 2, "Name", "C", "Peñón", None),
        ("../up/a.shp", 1, 5, 3, "Área", "F", "-1.5e3", -1500.0),
        ("../up/a.shp", 2, 5, *null_attributes),
        ("../up/a.shp", 3, 0, 1, "Id", "N", "*****", None),
        ("../up/a.shp", 3, 0, 2, "Name", "C", "12", None),
        ("../up/a.shp", 3, 0, 3, "Área", "F", "NaN", None),
        ("../up/a.shp", 4, 0, 1, "Id", "N", None, None),
        ("../up/a.shp", 4, 0, 2, "Name", "C", None, None),
        ("../up/a.shp", 4, 0, 3, "Área", "F", "1e999", None),
        ("b.shp", 1, 5, *null_attributes),
    ]
    assert collect_sorted_rows(store.read("rejected_layers")) == [("d.shp", "cut_off")]
    assert collect_sorted_rows(store.read("unusable_attribute_tables")) == [
        ("b.shp", "other_record_count")
    ]
    stored_feature = (
        store.read("attributed_features")
        .filter("outline_name = 'a' AND feature_id = 2")
        .first()
    )
    assert stored_feature.rings == [make_box(0, 0, 2, 2)]


def test_empty_folder_has_no_features(tmp_path):
    assert _read_partition_rows(tmp_path, 4096) == [[]]


@pytest.mark.parametrize(
    ("content", "reason"),
    [
        (DBF_BYTES[:20], "cut_off"),
        (DBF_BYTES[:70], "cut_off"),
        (DBF_BYTES[:-2], "cut_off"),
        (DBF_BYTES.replace(b"\r", b" "), "malformed"),
        (DBF_BYTES[:10] + b"\x07" + DBF_BYTES[11:], "malformed"),
        (make_attribute_table([], [()] * 200), "no_fields"),
        (make_attribute_table(FIELDS, [("1", "", "")]), "other_record_count"),
    ],
    ids=range(7),
)
def test_invalid_dbf_table_raises_with_reason(content, reason):
    with pytest.raises(dbase.UnusableTableError, match=reason):
        dbase.DbfTable.open(io.BytesIO(content), len(content), "latin-1", 200)


@pytest.mark.parametrize(
    ("code_page", "text", "encoding"),
    [
        (b"utf-8", "é€", "utf-8"),
        (b"\xef\xbb\xbf65001", "é€", "utf-8"),
        (b"ANSI 1251\n", "Ж", "cp1251"),
        (b"88592", "ł", "iso8859-2"),
        (b"ISO-8859-15", "€", "iso8859-15"),
        (b"System", "é", "latin-1"),
        (b"hex", "é", "latin-1"),
        (b"", "é", "latin-1"),
        (None, "é", "latin-1"),
    ],
)
def test_resolves_encoding_from_code_page(code_page, text, encoding):
    assert text.encode(encoding).decode(dbase.resolve_encoding(code_page)) == text
