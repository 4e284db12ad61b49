"""Archives that open but can't be read; their contents are made up for the test."""

import io
import zipfile

from flashgrid.sources.archives import _open


def packed() -> bytearray:
    out = io.BytesIO()
    with zipfile.ZipFile(out, "w", zipfile.ZIP_DEFLATED) as zf:
        zf.writestr("a-BODY.nc", bytes(range(256)) * 40)
    return bytearray(out.getvalue())


def test_flipped_bytes_and_encryption_are_reported():
    assert _open(bytes(packed()))[1] is None
    flipped = packed()
    flipped[45:60] = b"\xff" * 15
    assert _open(bytes(flipped))[0] is None
    encrypted = packed()
    encrypted[6] |= 1
    encrypted[encrypted.index(b"PK\1\2") + 8] |= 1
    assert _open(bytes(encrypted))[1].startswith("RuntimeError")
