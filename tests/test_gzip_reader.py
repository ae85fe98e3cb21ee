"""Reading gzip NDJSON export files into numbered lines."""
import gzip
import os
import tempfile

import pytest

from tessera.sources.lines import scan_ndjson_gz, strip_lines


def _write(folder, name, data: bytes):
    path = os.path.join(folder, name)
    with gzip.open(path, "wb") as f:
        f.write(data)
    return path


def test_physical_line_numbers_and_blank_lines(spark):
    folder = tempfile.mkdtemp(prefix="gz-test-")
    # Made-up export lines: an object, a blank line, padded text, an object.
    _write(folder, "MimicOrganization.ndjson.gz", b'{"a":1}\n\n  \r\n {"b":2} \n')
    _write(folder, "MimicLocation.ndjson.gz", b'{"c":3}\n')
    rows = sorted(
        (os.path.basename(r.source_file), r.line_number, r.content)
        for r in strip_lines(scan_ndjson_gz(spark, folder)).collect()
    )
    assert rows == [("MimicLocation.ndjson.gz", 1, '{"c":3}'),
                    ("MimicOrganization.ndjson.gz", 1, '{"a":1}'),
                    ("MimicOrganization.ndjson.gz", 4, '{"b":2}')]


def test_refuses_missing_and_wrong_names(spark):
    folder = tempfile.mkdtemp(prefix="gz-test-")
    with pytest.raises(FileNotFoundError):
        scan_ndjson_gz(spark, os.path.join(folder, "absent.ndjson.gz"))
    _write(folder, "notes.txt.gz", b"x\n")
    with pytest.raises(ValueError):
        scan_ndjson_gz(spark, folder)


def test_fails_on_undecodable_bytes(spark):
    folder = tempfile.mkdtemp(prefix="gz-test-")
    # Deliberately corrupted bytes, made up for the test.
    _write(folder, "MimicPatient.ndjson.gz", b'{"a":"\xff\xfe"}\n')
    with pytest.raises(Exception):
        scan_ndjson_gz(spark, folder).collect()
