"""Tests for archive and raw file ingestion. Corrupted archives and text are synthetic."""

import hashlib
import io
import random
import re
from datetime import date
from pathlib import Path

import pytest

from cardloom.plans.ingest import files
from cardloom.sources.csv_files import (
    scan_csv_files,
    filter_csv_files,
    read_uniform_csv,
)
from tests import expected
from tests.helpers import assert_rows_equal, create_dataframe

DAY, NEXT_DAY = date(2024, 1, 5), date(2024, 1, 6)


def md5(content):
    return hashlib.md5(content).hexdigest()


def read_stored_files(root):
    """Return the contents of all non-hidden files under root, keyed by relative path."""
    paths = (path for path in Path(root).rglob("[!._]*") if path.is_file())
    return {str(path.relative_to(root)): path.read_bytes() for path in paths}


def put(path, content):
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes(content)


def test_schema_inference_is_opt_in(spark, tmp_path):
    put(tmp_path / "a.csv", b'number,text\n007,"a\n""b"""\n12,\n')
    assert_rows_equal(
        read_uniform_csv(spark, str(tmp_path)), [("007", 'a\n"b"'), ("12", None)]
    )
    typed_df = read_uniform_csv(spark, str(tmp_path), infer_types=True)
    assert_rows_equal(typed_df.select("number"), [(7,), (12,)])


def inferred_type(values):
    all_integers = all(re.fullmatch(r"[+-]?[0-9]+", value) for value in values)
    matches_by_type = {
        "int": all_integers
        and all(expected.integer(value, 32) is not None for value in values),
        "bigint": all_integers
        and all(expected.integer(value) is not None for value in values),
        "double": all(expected.parse_numeric(value) is not None for value in values),
        "boolean": all(value.lower() in ("true", "false") for value in values),
    }
    return next(
        (dtype for dtype, matches in matches_by_type.items() if matches and values),
        "string",
    )


def expected_encoding_report(file_id, content):
    text = content.decode("utf-8", "surrogateescape")
    invalid_positions = [
        match.start() for match in re.finditer("[\udc80-\udcff]", text)
    ]
    first_invalid_offset = (
        len(text[: invalid_positions[0]].encode()) if invalid_positions else None
    )
    replacement_count = content.count("\ufffd".encode())
    status = (
        "invalid"
        if invalid_positions
        else "damaged_upstream" if replacement_count else "clean"
    )
    return (
        file_id,
        len(content),
        text.startswith("\ufeff"),
        len(invalid_positions),
        first_invalid_offset,
        replacement_count,
        status,
    )


def test_encoding_audit_detects_all_invalid_utf8_sequences(spark):
    rng = random.Random(1)
    boundary_bytes = b"a\x80\x8f\x90\x9f\xa0\xbd\xbf\xc0\xc2\xe0\xed\xef\xf0\xf4\xf5"
    rows = list(
        enumerate(
            bytes(rng.choices(boundary_bytes, k=rng.randrange(7))) for _ in range(5000)
        )
    )
    audit_df = files.audit_encodings(
        create_dataframe(spark, "file_id long, content binary", rows)
    )
    assert_rows_equal(audit_df, [expected_encoding_report(*row) for row in rows])
