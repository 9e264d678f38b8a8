"""Small raw tables of edge cases. All names, texts and malformed values are synthetic.

Each column is sampled from a pool of edge-case values, and about a third of the rows share each key.
"""

import json
import math
import random
from datetime import datetime

import pyarrow as pa
import pyarrow.parquet as pq

ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "boolean": pa.bool_(),
    "decimal(12,2)": pa.decimal128(12, 2),
    "timestamp_ntz": pa.timestamp("us"),
}
UNICODE_SPACES = "\N{NO-BREAK SPACE}\N{EM SPACE}"
EDGE_CASE_STRINGS = [
    *(
        None,
        "",
        " ",
        "a",
        "A",
        " a ",
        "b",
        "Émile",
        "\N{GRINNING FACE}",
        "\N{FULLWIDTH TILDE}",
    ),
    *(
        'say "hi", twice',
        "two\nlines",
        "old\r\nend",
        "back\\slash",
        "#1",
        "null",
        UNICODE_SPACES,
    ),
]
BAD_DATES = [
    *(None, "", "2024-02-31", "14/03/2024", " 2024-01-01", "2024-01-01\n", "2024-1-1"),
    *(
        "1999-12-31",
        "2026-01-01",
        "2020-01-01",
        "2025-12-31",
        "2024-01-31",
        "2024-02-29",
    ),
    *("0000-01-01", "0001-01-01", "1582-10-10", "9999-12-31"),
]
BAD_COUNTS = [
    None,
    "",
    "0",
    "007",
    "-1",
    "2.0",
    " 1",
    "1\n",
    "+1",
    "2147483647",
    "2147483648",
    "٣",
]
BAD_AMOUNTS = [
    *(
        None,
        "",
        "0",
        "5.",
        ".5",
        "9.995",
        "9.994999",
        "-3.005",
        "$9.99",
        "9,99",
        "1e2",
        "NaN",
    ),
    *("99999.99", "99999999.995", "4\n", "1" * 45),
]
BAD_DOUBLES = [None, math.nan, math.inf, -math.inf, 0.0, -0.0, -5.0, 1e9]
# Just before the spring-forward DST transition in the test session's time zone.
START_TIME = datetime(2024, 3, 10, 1, 50)
