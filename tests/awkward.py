"""Small input tables that cover edge cases. All data, including the corrupted text, is synthetic."""

from __future__ import annotations

import gzip
import random
import struct
from datetime import timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from termloom.sources.tables import SCHEMAS
from tests.support import utc

SUFFIX = ".txt.segmented"

WORDS = [
    *[
        "a",
        "b",
        "c",
        "江湖",
        "剑",
        "，",
        "A",
        "a!",
        "は",
        "プ",
        "はは",
        "9剑",
        "剑9",
        "c#",
        "a#b",
        "#x",
        "k:1;",
        "<t,2>",
    ],
    *[
        "Ka",
        "KA",
        "ｋａ",
        "ka",
        "ka.ve",
        "ka\\x",
        "ka\u2028ve",
        "(ka)",
        "5%",
        "_u",
        "é",
        "e\u0301",
        "ß",
        "İ",
        "ΟΣ",
    ],
    *[
        "𠮟",
        "𠮟る",
        "𠮟𠮟𠮟",
        "\ufffd",
        "\ufeffq",
        "c\x0bd",
        "e\xa0f",
        "g\u3000h",
        '"q"',
        "].",
        "aaa",
    ],
]

FILE_NAMES = [
    *[
        name + SUFFIX
        for name in [
            "d1",
            "d10",
            "d2",
            "a b",
            "c+d",
            "e%f",
            "g#h",
            "i,j>",
            "k:l;",
            "𠮟",
            "\ufffd",
            " ",
        ]
    ],
    *["d1.csv.segmented", "x" + "𠮟" * 14, "𠮟" * 14, "abcdefghij.txt", "a.txt", ""],
]

TIMES = [
    utc(1, 1),
    utc(1, 31, 23),
    utc(2, 1),
    utc(2, 14, 23),
    utc(2, 15),
    utc(2, 29, 23),
    utc(3, 1),
    utc(3, 12, 7),
]
DELAYS = [
    timedelta(hours=hours, microseconds=micros)
    for hours in (-1, 0, 24, 168)
    for micros in (0, 1)
]

NUMBER_TEXTS = [
    *[
        "1.50",
        "2.00",
        "1.5",
        "7",
        ".5",
        "5.",
        "1e3",
        "1E-4",
        " 2.50 ",
        "+3.00",
        "-1.25",
        "-0",
        "12345678.00",
        "0.001",
    ],
    *["2e23", "1e999", "NaN", "Infinity", "-Infinity"],
]
MALFORMED_TEXTS = [
    *[None, "", " ", ".", "1,50", "n/a", "1.5d", "0x10"],
    *["inf", "nan", " NaN", "+Infinity", "１", "1\n", "\t1"],
]


def _random_text(rng: random.Random, num_words: int) -> str:
    words = rng.choices(
        WORDS, weights=[1 / (rank + 1) for rank in range(len(WORDS))], k=num_words
    )
    return "".join(
        word + rng.choice([" ", " ", "  ", "\t", "\f", "\r\n"]) for word in words
    )


def _with_duplicates(rng: random.Random, rows: list[tuple]) -> list[tuple]:
    """Duplicate a sample of the rows, repeat the first row many times, and shuffle the result."""
    all_rows = rows + rng.sample(rows, len(rows) // 8) + rows[:1] * (len(rows) // 4)
    return rng.sample(all_rows, len(all_rows))


def _corpus_lines(rng: random.Random) -> list[tuple]:
    files = [("in/0", name) for name in FILE_NAMES] + [
        (f"in/{i}", "untitled" + SUFFIX) for i in range(11)
    ]
    rows = []
    for file_index, (folder, name) in enumerate(files):
        texts = [_random_text(rng, rng.randint(1, 25)) for _ in range(4)]
        texts += [
            None,
            "",
            " \t",
            "everywhere a a a",
            "一 二 三 四 五 六 七 八 九 十"[: 7 + file_index],
        ]
        if file_index % 5:
            texts.append(f"name{file_index} " * 3 + f"name{file_index + 1} " * 3)
        for line_index, text in enumerate(texts):
            received_at = rng.choice(TIMES)
            modified_at = (
                received_at - rng.choice(DELAYS) if rng.random() < 0.9 else None
            )
            rows.append((name, folder, line_index * 97, text, modified_at, received_at))
    rows += [
        (
            "d1" + SUFFIX,
            "in/1",
            0,
            "江湖剑は未知𠮟るaaaa江湖江湖剑剑ka 丁丁丁丁丁丁丁丁丁丁丁丁丁丁丁丁丁",
            utc(1, 1),
            utc(1, 2),
        ),
        ("blank" + SUFFIX, "in/0", 0, None, None, utc(4, 2)),
        ("plain" + SUFFIX, "in/0", 0, "everywhere", utc(1, 1), utc(1, 9)),
    ]
    return _with_duplicates(rng, rows)


def _corpus_files(rng: random.Random) -> list[tuple]:
    gzipped = gzip.compress(
        "\ufeffpacked 剑\r\nb\rc\n\n".encode() + b"a\xe4\xb8 \xed\xa0\x80"
    )
    large_gzipped = gzip.compress(_random_text(rng, 50_000).encode())
    files = {
        f"drop-1/{name}": _random_text(rng, 12).encode()
        for name in FILE_NAMES
        if name and ":" not in name
    }
    files |= {
        f"drop-2/d1{SUFFIX}": b"\xef\xbb\xbfq\r\nr\rs\n\na b",
        f"drop-2/bytes{SUFFIX}": b"a\xffb c \xf0\x9f\x98 \xed\xa0\x80 \xe4\xb8\nd\xc2\x85e\x0bf\x0cg",
        f"drop-2/e%20f{SUFFIX}": b"a",
        f"drop-2/[x]{{y}}*?={SUFFIX}": b"a",
        f"drop-2/mark{SUFFIX}": b"\xef\xbb\xbf",
        f"drop-2/empty{SUFFIX}": b"",
        f"drop-2/null{SUFFIX}": None,
        f"drop-2/p %+#[1]{SUFFIX}.gz": gzipped,
        f"drop-2/twice{SUFFIX}.gz": gzipped + gzipped,
        f"drop-2/cut{SUFFIX}.gz": large_gzipped[:-40],
        f"drop-2/not packed{SUFFIX}.gz": b"a b c",
        f"drop-2/nothing{SUFFIX}.gz": gzip.compress(b""),
        "drop-2/s.gz": gzipped,
        **{
            f"drop-3/{name}{SUFFIX}": b"hidden"
            for name in ["_a", ".a", "_a=b", "_metadata"]
        },
    }
    return list(files.items())


def _term_cells(rng: random.Random) -> list[tuple]:
    keys = WORDS[::2] + [f"old{i}" for i in range(12)]
    cells = [
        (key, "value", "num", text)
        for key, text in zip(keys, NUMBER_TEXTS + MALFORMED_TEXTS)
    ]
    cells += [
        ("a", "value", "alt", "1.50"),
        ("a", "value", "", "1.50"),
        ("一", "value", "num", "1.71"),
    ]
    cells += [
        ("a", family, "num", "1.00") for family in ["Value", "", "007", "a/b=c %", "家"]
    ]
    cells += [
        (key, "shelf", f"s{i}", rng.choice(NUMBER_TEXTS))
        for key in WORDS[:5]
        for i in range(4)
    ]
    return [*cells, ("b", "meta", "note", "free\ttext"), ("c", "meta", "count", "1")]


def _cell_writes(rng: random.Random) -> list[tuple]:
    keys = ["a"] * 8 + WORDS[:8] + ["old11", "old0", "new", "", None]
    columns = [("value", "num")] * 5 + [("value", "alt"), ("Value", "num"), ("", "")]
    values = ["1.50", "1.50", "2.00", None, None, "n/a"]
    rows = [
        (
            write_id,
            rng.choice(keys),
            *rng.choice(columns),
            rng.choice(values),
            *rng.choices(TIMES, k=2),
        )
        for write_id in rng.sample(range(-20, 500), 160)
    ]
    return _with_duplicates(rng, rows)


def _frequency_rows() -> list[tuple]:
    numbers = [
        5 / 3,
        0.0,
        -0.0,
        -2.5,
        5e-324,
        1.7976931348623157e308,
        2.5e-310,
        float("nan"),
        float("inf"),
    ]
    values = [struct.pack(">d", number) for number in numbers] + [
        None,
        b"",
        b"1.5",
        bytes(9),
    ]
    frequency_cell = ("properties", "frequent", values[0])
    audit_cell = ("audit", "by", b"\xffme")
    return [
        *[
            (word, [("properties", "frequent", value), audit_cell])
            for word, value in zip(WORDS, values)
        ],
        (
            "repeats",
            [
                frequency_cell,
                None,
                frequency_cell,
                ("properties", None, values[3]),
                (None, "x", values[0]),
            ],
        ),
        ("other case", [("Properties", "frequent", values[0])]),
        ("null", None),
        ("empty", []),
    ]


def _archived_index(rng: random.Random) -> list[tuple]:
    lines = [
        *[
            "a\t1.50,\td1:2;d2:1;",
            "a\t1.00,\td1:1;",
            "b\t01.00,\td1:1;",
            "c\t2.00,\td2:002;d10:2;",
            "z\t0.00,\td3:0;",
        ],
        *[
            "d e\t1.00,\td1:1;d1:1;",
            "k:1;\t999999999.00,\ta b,>:999999999;",
            "𠮟\t1.00,\t\ufffd:1;𠮟:1;",
        ],
        "even\t1.12,\t" + "".join(f"e{i}:{1 + (i == 0)};" for i in range(8)),
        "exact\t1.08,\t" + "".join(f"f{i:02}:{1 + 3 * (i == 0)};" for i in range(40)),
        "tiny\t0.01,\t" + "".join(f"g{i:03}:{int(i == 0)};" for i in range(200)),
        "long\t1.00,\t" + "".join(f"h{i:05}:1;" for i in range(20_000)),
        *[
            None,
            "",
            "\t1.00,\td1:1;",
            "a\t1,00,\td1:1;",
            "a\t1.00,\td1:1",
            "a\t1.00,\t",
            "a\t1.00,\td1:1;\n",
        ],
        *[
            "a\t1.00,\td1:1234567890;",
            "a\t1.00,\td1:１;",
            "a\t1.00,\t:1;",
            "a\t1.00,\td:1:1;",
            "a\t1.0,\td1:1;",
        ],
    ]
    rows = [(1, f"part-{i % 2}", i, line) for i, line in enumerate(lines)]
    rows += [(2, "part-0", 0, "b\t3.00,\td1:3;"), (10, "part-0", 0, "n\t1.00,\te1:1;")]
    rows += [(11, "part-0", 0, "a\t1.00,\td2:")]
    return _with_duplicates(rng, rows)


def _archived_reports(rng: random.Random) -> list[tuple]:
    posting = "\t<d1,1>;"
    total = "\t[total=1/1,average=1.00]."
    records = [
        [posting, total],
        [
            "good\t",
            "\t<a,b>.txt,2>;",
            None,
            "\t<<x,3>,01>;",
            "\t[total=03/2,average=9.99].",
        ],
        ["repeats\t", posting, posting, "\t[total=2/2,average=1.00]."],
        ["a;<b,1>;\t", posting, total],
        [
            "long\t",
            *[f"\t<d{i},2>;" for i in range(300)],
            "\t[total=600/300,average=2.00].",
        ],
        ["wrong sum\t", posting, "\t[total=2/1,average=1.00]."],
        ["wrong count\t", posting, "\t[total=1/2,average=1.00]."],
        ["no total\t", posting],
        ["no postings\t", "\t[total=0/0,average=0.00]."],
        ["total first\t", total, posting],
        ["two totals\t", posting, total, total],
        ["junk inside\t", posting, "\t<d2,1", total],
        ["no tab", posting, total],
        ["cut by a blank line\t", posting, "", total],
        ["whole\t<d1,2>;<total,9>;<total,11>."],
        ["whole but wrong\t<d1,2>;<total,3>."],
        ["whole but followed\t<d1,2>;<total,2>.", posting],
        ["whole but empty\t<total,0>."],
        ["w;\t<a,1>,2>;<total,2>."],
    ]
    lines = [line for record in records for line in record]
    rows = [("r/part-0", 9 * i, line) for i, line in enumerate(lines)]
    return _with_duplicates(
        rng, rows + [("r/part-1", i, line) for i, line in enumerate(lines[:12])]
    )


def _document_changes(rng: random.Random) -> list[tuple]:
    docs = [
        "d1",
        "d2",
        "d10",
        "untitled",
        "a b",
        "𠮟",
        "fresh",
        "d1" + SUFFIX,
        "plain",
        "unknown",
        "",
        None,
    ]
    kinds = ["put"] * 5 + ["delete"] * 2 + ["PUT", "touch", None]
    texts = {
        change_id: _random_text(rng, rng.randint(0, 6)) or None
        for change_id in rng.sample(range(200), 70)
    }
    rows = [
        (change_id, rng.choice(docs), rng.choice(kinds), text, *rng.choices(TIMES, k=2))
        for change_id, text in texts.items()
    ]
    return _with_duplicates(rng, rows)


def _doc_catalog(rng: random.Random) -> list[tuple]:
    docs = [name.removesuffix(SUFFIX) for name in FILE_NAMES[:11]] + [
        "untitled",
        "blank",
        "absent",
        "D1",
    ]
    authors = ["Ann", "ann", "", "笔名", None]
    genres = ["epic", "epic", "Epic", "", None]
    return [
        (doc, rng.choice(authors), rng.choice(genres), rng.choice(TIMES))
        for doc in docs
    ]


def _stop_words() -> list[tuple]:
    stop_lists = {
        "punctuation": ["，", "，", None, ""],
        "latin": ["b", " c", "absent"],
        "retired": ["，", "は"],
    }
    return [(name, term) for name, terms in stop_lists.items() for term in terms]


def _saved_searches() -> list[tuple]:
    search_terms = [
        "a",
        "a a",
        " a\tb ",
        "b a 江湖",
        "a b a",
        "二 三 四 五",
        "一 十",
        "a absent",
        "江湖𠮟 Kb ba",
        " ",
        None,
    ]
    kinds = ["all", "any", "phrase", "near", "ranked", "context"]
    searches = [(kind, terms, None) for kind in kinds for terms in search_terms]
    searches += [
        (kind, "a 剑", excluded)
        for kind in kinds
        for excluded in ["Ka ß", "a", "", "absent"]
    ]
    patterns = [
        "*",
        "?",
        "??",
        "k*",
        "ka?ve",
        "ka.* ka\\*",
        "*%",
        "_*",
        "(ka?",
        "𠮟?",
        "*𠮟*𠮟",
        "**a**a*",
        "].",
        "a* *a",
    ]
    searches += [("wildcard", pattern, None) for pattern in patterns] + [
        (None, "𠮟り", None),
        ("ALL", "x", None),
    ]
    return [(search_id, *search) for search_id, search in enumerate(searches)]


def _documents(rng: random.Random) -> list[tuple]:
    return [(doc_id, _random_text(rng, 9)) for doc_id in range(-1, 12)] + [
        (20, None),
        (21, ""),
        (22, "a b"),
        (23, "a b"),
    ]


ROWS = {
    "corpus_lines": _corpus_lines(random.Random(1)),
    "corpus_files": _corpus_files(random.Random(2)),
    "term_cells": _term_cells(random.Random(3)),
    "cell_writes": _cell_writes(random.Random(4)),
    "frequency_rows": _frequency_rows(),
    "archived_index": _archived_index(random.Random(5)),
    "archived_reports": _archived_reports(random.Random(6)),
    "document_changes": _document_changes(random.Random(7)),
    "doc_catalog": _doc_catalog(random.Random(8)),
    "stop_words": _stop_words(),
    "saved_searches": _saved_searches(),
    "documents": _documents(random.Random(9)),
}


def write_rows(path: Path, name: str, rows: list[tuple]) -> None:
    """Write rows of the input table ``name`` as one Parquet file."""
    schema = to_arrow_schema(StructType.fromDDL(SCHEMAS[name]))
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema),
        path,
    )


def write_tables(tables_dir: Path, tables: dict[str, list[tuple]]) -> str:
    """Write the input tables to ``tables_dir`` and return its path."""
    for name, rows in tables.items():
        write_rows(tables_dir / f"{name}.parquet", name, rows)
    return str(tables_dir)
