"""Pure-Python reference implementations for expected results that SQL cannot express."""

import gzip
import io
import json
import re
import tarfile
import zlib
from fractions import Fraction

from cardloom.schema import CARD_FIELDS, INTEGER_FIELDS, LIST_FIELDS, FREE_TEXT_FIELDS


def parse_numeric(text):
    """Parse a numeric string to its exact value, or return None if it is not numeric."""
    if text is not None and re.fullmatch(r"[+-]?[0-9]+(\.[0-9]*)?", text):
        return Fraction(text)
    return None


def integer(text, bits=64):
    value = parse_numeric(text)
    if value is not None and -(2 ** (bits - 1)) <= int(value) < 2 ** (bits - 1):
        return int(value)
    return None


def under_cap(text, cap=1000):
    return parse_numeric(text) is not None and parse_numeric(text) <= cap


def unescape(text):
    if text and text.startswith('"[\\"') and text.endswith('\\"]"'):
        return text.replace("\\", "")
    return text


def items(text):
    if not text:
        return None
    text = unescape(text)
    try:
        parsed = json.loads(text[1:-1] if text[0] == text[-1] == '"' else text)
    except ValueError:
        parsed = None
    if isinstance(parsed, list) and all(isinstance(item, str) for item in parsed):
        return parsed
    return text.split(",")


def parse_csv_rows(content):
    """Parse CSV bytes character by character and return all rows, including the header."""
    text = content.decode("utf-8-sig", "replace")
    rows = []
    row = []
    field = ""
    in_quotes = False
    row_started = False
    pos = 0
    while pos < len(text):
        char = text[pos]
        next_char = text[pos + 1 : pos + 2]
        if in_quotes and char == next_char == '"':
            field, pos = field + '"', pos + 1
        elif char == '"' and (in_quotes or not field):
            in_quotes, row_started = not in_quotes, True
        elif in_quotes or char not in ",\r\n" or (char == "\r" and next_char != "\n"):
            field, row_started = field + char, True
        elif char == ",":
            row = [*row, field or None]
            field = ""
            row_started = True
        elif char == "\n":
            rows += [[*row, field or None]] if row_started else []
            row, field, row_started = [], "", False
        pos += 1
    return rows + ([[*row, field or None]] if row_started else [])


def parse_csv_cards(content):
    header, *records = parse_csv_rows(content) or [[]]
    row_dicts = (dict(zip(header, record)) for record in records)
    return [{name: row.get(name) for name in CARD_FIELDS} for row in row_dicts]


def filter_csv_files(files):
    return [file for file in files if file["file_name"].endswith(".csv")]


def cleansed(card):
    text_fields = {
        name: card[name] and card[name].replace("\n", " ") for name in FREE_TEXT_FIELDS
    }
    return card | text_fields | {name: unescape(card[name]) for name in LIST_FIELDS}


def build_warehouse_row(card, day, bits=64):
    list_fields = {name: items(card[name]) for name in LIST_FIELDS}
    integer_fields = {name: integer(card[name], bits) for name in INTEGER_FIELDS}
    partition_values = {
        "partition_year": day.year,
        "partition_month": day.month,
        "partition_day": day.day,
    }
    return cleansed(card) | list_fields | integer_fields | partition_values


def build_serving_row(card, day):
    row = build_warehouse_row(card, day, bits=32)
    for name in LIST_FIELDS:
        if row[name] is not None:
            row[name] = json.dumps(row[name], separators=(",", ":"), ensure_ascii=False)
    return row


def members(content):
    """Return (name, bytes) for each regular file in an archive, or None if it is unreadable."""
    try:
        tar_bytes = gzip.decompress(content)
        with tarfile.open(fileobj=io.BytesIO(tar_bytes), mode="r:") as archive:
            files = [
                (e.name, archive.extractfile(e).read()) for e in archive if e.isreg()
            ]
    except (OSError, EOFError, zlib.error, tarfile.TarError):
        return None
    return files if tar_bytes.endswith(bytes(1024)) else None


def edit_distance(first, second):
    costs = list(range(len(second) + 1))
    for i, left in enumerate(first, start=1):
        prev_costs, costs = costs, [i]
        for j, right in enumerate(second):
            costs.append(
                min(
                    prev_costs[j] + (left != right),
                    prev_costs[j + 1] + 1,
                    costs[-1] + 1,
                )
            )
    return costs[-1]


def is_within_edit_distance(first, second, max_edits):
    """Check that the edit distance is at most ``max_edits``. The first two checks are only prefilters."""
    return (
        abs(len(first) - len(second)) <= max_edits
        and len(set(first) - set(second)) <= max_edits
        and edit_distance(first, second) <= max_edits
    )


def groups(nodes, edges):
    """Map each node to the set of nodes in its connected component."""
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            merged = components[a] | components[b]
            components.update(dict.fromkeys(merged, merged))
    return components


def get_latest_cards(records):
    """Map each non-null name to its record with the highest ``row_id``."""
    sorted_records = sorted(records, key=lambda record: record["row_id"])
    return {
        record["name"]: record
        for record in sorted_records
        if record["name"] is not None
    }
