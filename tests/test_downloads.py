"""A download run over offered archives; names and contents are made up, or those of the tables."""

import io
import zipfile

import pytest
from flashgrid.sources.archives import download_new

OFFER = "SATA+LI-2-LFL--FD-ARC_20250101000000_{0}000000_{0}000006_0001_0000"


def archive(**members):
    file = io.BytesIO()
    with zipfile.ZipFile(file, "w") as z:
        for name, text in members.items():
            z.writestr(name, text)
    return file.getvalue()


def test_only_new_products_are_unpacked(spark, tmp_path):
    (tmp_path / "old_BODY.nc").write_text("old")
    (tmp_path / "a_BODY.nc").write_text("before")
    offers = [
        ("in/1/" + OFFER.format("20250102") + ".zip", archive(**{"a_BODY.nc": "first", "b_BODY.nc": "b", "x_TRAIL.nc": "t", "sub/c_BODY.nc": "c"})),
        ("in/2/" + OFFER.format("20250103") + ".zip", archive(**{"a_BODY.nc": "last"})),
        ("in/" + OFFER.format("20250104"), b"PK damaged"),
        ("in/" + OFFER.format("20250105") + ".zip", archive(**{"held_BODY.nc": "h"})),
        ("in/other.zip", archive(**{"other_BODY.nc": "o"})),
        ("in/" + OFFER.format("20250106") + ".zip", archive(**{"manifest.xml": "m"})),
    ]
    held = "SATA+LI-2-LFL--FD-BODY_20250105000050_20250105000000_20250105000006_0001_0001.nc"
    listing = spark.createDataFrame([(held, "local"), (OFFER.format("20250103"), "remote")], "file_name string, store string")
    found = download_new(spark.createDataFrame(offers, "path string, content binary"), listing, str(tmp_path)).orderBy("path").collect()
    assert {r.path: (r.status, r.new_files) for r in found} == dict(zip(
        [path for path, _ in offers], [("saved", 2), ("saved", 1), ("unreadable", 0), ("present", 0), ("invalid", 0), ("saved", 0)]))
    assert {p.name: p.read_text() for p in tmp_path.iterdir()} == {"old_BODY.nc": "old", "a_BODY.nc": "last", "b_BODY.nc": "b"}
