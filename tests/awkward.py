"""Generators for small input tables in which nearly every value is an edge case.

All data is synthetic, including the deliberately corrupted text and archives.
"""

import gzip
import io
import random
import tarfile
from datetime import date, datetime, time, timedelta

import pyarrow.parquet as pq

from cardloom.schema import CARD_FIELDS, INTEGER_FIELDS, LIST_FIELDS, FREE_TEXT_FIELDS
from cardloom.sources.tables import TABLE_SCHEMAS
from tests import expected
from tests.helpers import create_arrow_table

# Covers a leap day and the start of daylight saving time in New York.
DAYS = [
    date(2024, 2, 28),
    date(2024, 2, 29),
    date(2024, 3, 2),
    date(2024, 3, 9),
    date(2024, 3, 10),
]

IDS = [
    None,
    "",
    "n/a",
    "x9",
    " 7",
    "7\n",
    "1e2",
    "-0",
    "0",
    "-3",
    "-12.5",
    "+4",
    "9",
    "10",
    "12",
]
IDS += [
    "012",
    "12.0",
    "999.",
    "1000",
    "1000.0",
    "1000.5",
    "1001",
    "99999999999999999999",
    "#1",
]
LONG_NAME = "The Lantern That Waits Beside the Long Road Home Again"
NAMES = [
    None,
    "",
    "  ",
    "A",
    "Ab",
    "Ring",
    "ring",
    "Spring Tide",
    "Sprung Tide",
    "100% _Ore_",
]
NAMES += [
    "Café",
    "Cafe\u0301",
    "Caf\ufffd",
    "Æther",
    "🕯 Wick",
    "\uffee Dot",
    "aaaa",
    LONG_NAME,
]
ARTISTS = [
    None,
    "",
    " ",
    "Zoë Ann",
    "Zoe Ann",
    "Zoe Anne",
    " zoe anne ",
    "Zo\ufffd Ann",
    "Bo",
    "B",
]
TEXT_VALUES = [
    None,
    "",
    "\\N",
    "a\nb",
    "a\r\nb",
    "a\rb",
    "a\n\nb\\n",
    ' "q" #1, x ',
    "tab\t ",
    '"\0',
]
TEXT_VALUES += ["Siphon vigor, siphon!", "rivals' 3vigor"]
TEXT_VALUES += ["caf\ufffd 🕯", "café 🕯", "cafe 🕯", "\ufffd\ufffd"]
TEXT_VALUES += [
    f'Fetch one named "{name}" or named "Ring".'
    for name in ("A", "Ab", "ring", "Nobody")
]
LISTS = [
    None,
    "",
    "[]",
    '"[]"',
    "W",
    "W,U",
    "a,,a",
    " a, b",
    "a\x02\x02b",
    '["a,b","é🕯"]',
    "[1]",
]
LISTS += ['"[\\"W\\",\\"G\\"]"', '"[\\"a\\b\\"]"', '"[\\"a', '"["R"]"']
LISTS += ["['a']", '["a"] x', '[ "a" , "" ]']
LISTS += ['["a",null]', '["\\u00e9\\n\\"q"]', '"[\\"a\\",b\\"]"', "\\N"]
INTEGERS = [
    None,
    "",
    "0",
    "007",
    "3.0",
    "3.",
    ".5",
    "0.5",
    "-2.7",
    "+4",
    " 2",
    "2\n",
    "1e1",
    "٣",
]
INTEGERS += [
    "17",
    "250",
    "2147483647",
    "2147483648",
    "-2147483648.9",
    "9223372036854775808",
]
OTHER_VALUES = [None, "", "common", "rare", "Rare", "007", "true", "#", '"', "\\"]
PAGES = [
    None,
    None,
    "1",
    "2",
    "02",
    "3",
    "7",
    "0",
    "-1",
    "",
    "1.0",
    "999999999",
    "1000000000",
]

VALUES = dict.fromkeys(CARD_FIELDS, OTHER_VALUES) | dict.fromkeys(LIST_FIELDS, LISTS)
VALUES |= dict.fromkeys(INTEGER_FIELDS, INTEGERS) | dict.fromkeys(
    FREE_TEXT_FIELDS, TEXT_VALUES
)
VALUES |= {"id": IDS, "name": NAMES, "artist": ARTISTS}
VALUES |= {"multiverseId": [None, "", "n/a", "5\n", *map(str, range(150))]}


def card(rng):
    return {name: rng.choice(values) for name, values in VALUES.items()}


def _random_arrival_time(rng, day):
    return datetime.combine(day, time(2, 30)) + timedelta(
        hours=rng.choice([0, 0, 21.5, 50])
    )


def raw_cards(rng):
    cards, rows = [card(rng) | {"id": id_} for id_ in IDS], []
    for day in DAYS:
        for current in cards:
            if rng.random() < 0.4:
                name = rng.choice(
                    ["name", "artist", "text", "edhrecRank", "multiverseId"]
                )
                current[name] = rng.choice(VALUES[name])
            copies = [dict(current)] * rng.choice([0, 1, 1, 1, 2])
            copies += [card(rng) | {"id": current["id"]}] * (rng.random() < 0.2)
            rows += [
                c | {"snapshot_date": day, "landed_at": _random_arrival_time(rng, day)}
                for c in copies
            ]
        for name in ("Mover", "mover", "Steady"):
            rank = (
                "5"
                if name == "Steady"
                else rng.choice(["0", "08", "90", "999999999", None])
            )
            date_fields = {
                "snapshot_date": day,
                "landed_at": _random_arrival_time(rng, day),
            }
            printing = {"setCode": "SET", "number": "1", "name": name}
            rows.append(card(rng) | date_fields | printing | {"edhrecRank": rank})
    row_ids = rng.sample(range(-50, 1000), len(rows))
    return [
        row | {"row_id": row_id, "uuid": rng.choice(OTHER_VALUES)}
        for row, row_id in zip(rows, row_ids)
    ]


def _format_csv_field(value, sep, null_value):
    if value is None:
        return null_value
    if value == "" or any(char in value for char in sep + '"\r\n'):
        return '"' + value.replace('"', '""') + '"'
    return value


def build_csv_bytes(header, records, line_end="\n"):
    lines = [
        ",".join(_format_csv_field(value, ",", "") for value in row)
        for row in [header, *records]
    ]
    return "".join(line + line_end for line in lines).encode()


def build_card_csv(cards):
    return build_csv_bytes(
        CARD_FIELDS, [[record.get(name) for name in CARD_FIELDS] for record in cards]
    )


def generate_edge_case_csv(rng):
    header = (
        rng.sample([*CARD_FIELDS, "uuid", "Name"], 25)
        if rng.random() < 0.7
        else CARD_FIELDS
    )
    records = [
        [rng.choice(VALUES.get(name, OTHER_VALUES)) for name in header]
        for _ in range(4)
    ]
    records += [records[0], records[1][:3], [*records[2], "surplus", None], [], [""]]
    content = build_csv_bytes(header, records, rng.choice(["\n", "\r\n"]))
    content = rng.choice([b"", b"\xef\xbb\xbf", b"\xef\xbb\xbf\r\n", b"\n\n"]) + content
    content = content.replace(
        "é".encode(), rng.choice([b"\xe9", b"\xe2\x80", "é".encode()])
    )
    return content.rstrip(b"\r\n") if rng.random() < 0.3 else content


def raw_files(rng):
    contents = [generate_edge_case_csv(rng) for _ in range(14)]
    contents += [
        b"",
        b"\xef\xbb\xbf",
        b"id,name\n",
        b" \n \n",
        b"id,name\n1,a\rb\n2,\xf0\x9f\x95",
    ]
    contents += [
        b"int,big,real,huge,flag,mixed,none\n-007,2147483648,1.,9223372036854775808,TRUE,true,\n"
        b"+1,00,02,1,false,1,\n"
    ]
    file_names = [
        "cards.csv",
        "cards.csv",
        "../up.csv",
        "_a b%20*.csv",
        ".csv",
        "x.csv.tmp",
        "X.CSV",
    ]
    files = [
        (rng.choice(DAYS[1:]), rng.choice(file_names), content) for content in contents
    ]
    files += [(DAYS[-1], name, contents[0]) for name in file_names] + [
        (DAYS[0], "only.log", b"id\n1")
    ]
    return [
        (file_id, day, _random_arrival_time(rng, day), *rest)
        for file_id, (day, *rest) in enumerate(files)
    ]


def build_tar_bytes(files):
    """Build a tar from (name, content) pairs: bytes for a file, str for a symlink, None for a directory."""
    buffer = io.BytesIO()
    with tarfile.open(fileobj=buffer, mode="w") as archive:
        for name, content in files:
            entry = tarfile.TarInfo(name)
            if isinstance(content, bytes):
                entry.size = len(content)
                archive.addfile(entry, io.BytesIO(content))
            else:
                entry.type = tarfile.DIRTYPE if content is None else tarfile.SYMTYPE
                entry.linkname = content or ""
                archive.addfile(entry)
    return buffer.getvalue()


def build_archive(*files):
    return gzip.compress(build_tar_bytes(files), mtime=0)


def warehouse_lines(rng):
    def generate_line():
        values = (value and value.replace("\n", " ") for value in card(rng).values())
        return "#".join(_format_csv_field(value, "#", "\\N") for value in values)

    header, rows = "#".join(CARD_FIELDS), []
    first_lines = [header, header, header.upper(), header + "#x", None, header]
    for export_id, first_line in enumerate(first_lines):
        malformed_lines = ["", " ", "1#short", generate_line() + "#long", header]
        lines = [first_line, *(generate_line() for _ in range(8)), *malformed_lines]
        day = DAYS[0] if export_id == 5 else DAYS[1]
        rows += [
            (export_id, i + 1, day, line)
            for i, line in enumerate(lines)
            if line is not None
        ]
    return rows


def served_cards(rng):
    rows = [
        expected.build_serving_row(card(rng), rng.choice(DAYS[:2])) for _ in range(60)
    ]
    return rows + rows[:9] + [rows[0] | {"id": "withdrawn"}]


def api_requests(rng):
    search_terms = [
        *NAMES,
        *ARTISTS,
        "RING",
        "rin",
        "%",
        "_",
        "a",
        "aa",
        "cafe",
        "🕯",
        "Rign",
        "x" * 300,
    ]
    search_terms += [
        "Sprng Tid",
        "zq",
        LONG_NAME.replace("Long", "Lung")[1:],
        LONG_NAME[3:40],
    ]
    terms_by_route = {"id": IDS, "multiverseId": VALUES["multiverseId"]}
    routes = [
        "list",
        "id",
        "id",
        "multiverseId",
        "name",
        "name",
        "artist",
        "NAME",
        None,
    ]
    routes += ["autocomplete"] * 4
    start_times = [datetime(2024, 2, 28, 23, 58), datetime(2024, 3, 10, 1, 59)]
    start_times += [datetime(2024, 3, 9, 2, 30)]
    gap_seconds = [0, 0, 0.000001, 1, 2, 3, 3, 3.000001, 30, 60]
    rows = []
    for session_id in (None, 1, 2, 3):
        for requested_at in start_times:
            for _ in range(45):
                route = rng.choice(routes)
                logged_at = requested_at + timedelta(
                    seconds=rng.choice([0, 1, 3600, 3600.000001, 90000])
                )
                term, page, page_size = rng.choice(
                    terms_by_route.get(route, search_terms)
                ), *rng.choices(PAGES, k=2)
                rows.append(
                    (requested_at, logged_at, session_id, route, term, page, page_size)
                )
                requested_at += timedelta(seconds=rng.choice(gap_seconds))
    for second in range(0, 20, 2):
        requested_at = datetime(2024, 3, 1, 23, 59, 50) + timedelta(seconds=second)
        rows.append(
            (
                requested_at,
                requested_at + timedelta(days=second % 3 * 4),
                4,
                "autocomplete",
                "rin",
                None,
                None,
            )
        )
    rows_with_ids = [
        (request_id, *row)
        for request_id, row in zip(rng.sample(range(9999), len(rows)), rows)
    ]
    return rows_with_ids + rng.choices(rows_with_ids, k=80)


def write_tables(data_dir, rows_by_table):
    """Write all six tables as Parquet. Tables missing from ``rows_by_table`` are written empty."""
    for name, schema in TABLE_SCHEMAS.items():
        pq.write_table(
            create_arrow_table(schema, rows_by_table.get(name, [])),
            data_dir / f"{name}.parquet",
        )
    return str(data_dir)
