"""A small retail dataset covering the edge cases that each table's schema allows.

All rows are synthetic test data, including the deliberately malformed dump and CSV lines.
"""

import math
import random
from datetime import datetime, timezone

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType
from cartweave.sources.tables import SCHEMAS, table_path

START = datetime(2024, 3, 10, tzinfo=timezone.utc)

# U+FF21 sorts before U+1F600 by code point, but after it by UTF-16 code unit.
KEYS = [
    "0000000001",
    "b1",
    "B1",
    "N/A",
    "é",
    "\uff21",
    "\U0001f600",
    *(f"K{n}" for n in range(17)),
]
IDS = [-(2**63), -7, 0, 2**31, 2**62, *range(10, 200, 10)]
TITLES = [
    None,
    "",
    "N/A",
    "None",
    " padded ",
    'Say "hi", \\ bye',
    "Alpha",
    "alpha",
    "e\u0301",
    "é",
]
GROUPS = [None, "", "N/A", "Book", "Book", "Book", "book", "DVD"]
NUMBERS = [None, math.nan, math.inf, -math.inf, 1.0, 1.5, 2.0, 3.0, 3.5, 4.0, 4.5, 5.0]
FILE_NAMES = [
    "a.txt",
    "B.txt",
    "_hidden",
    ".dot",
    "100% é+~*[x]:y=z.gz",
    "007",
    "part-1",
]

DUMP_LINES = [
    *[
        "Id: 1",
        "Id:",
        "\u3000Id:2",
        "Id: 3",
        "id: 4",
        "see Id: 5",
        "",
        " \t",
        "# header",
    ],
    *[
        "ASIN: {0}",
        "ASIN: {0}",
        "\xa0ASIN:{0}\x1f{1}",
        "ASIN:",
        "ASIN: \x85",
        "asin: {0}",
    ],
    *[
        "  title: One\u2028two ",
        "title:",
        "title: group: Id: x",
        "title:\u200bZero\x00",
        "group:",
    ],
    *["  group: Book", "group:\x1cDVD\x1d", "similar: 0", "similar:", "similar: x {0}"],
    *[
        "similar: 3 {0}  {1}\t{2}",
        "similar:2\u2003{0} {0}",
        "similar: 01 {1}",
        "similar: 2{0} {1}",
    ],
    *[
        "similar: \u0663 {0}",
        "|A[1]|B[2]|C[3]",
        " |A[1]||B[2]|",
        "|",
        "| |x\u2029y",
        "A|B",
    ],
    "2020-2-29 customer: {0} rating: 5 votes: 000000009 helpful: 10",
    "1900-01-01\xa0customer:\tC2  rating: 1 votes: 0 helpful: 0\x85",
    "2021-2-29 customer: C1 rating: 5 votes: 1 helpful: 1",
    "1899-1-1 customer: C1 rating: 5 votes: 1 helpful: 1",
    "2020-1-1 customer: C1 rating: 6 votes: 1 helpful: 1",
    "2020-1-1 customer: C1 rating: 3 votes: 1234567890 helpful: 1",
    "2020-1-1 customer: C1 rating: 3 votes: 1 helpful: 1 extra",
    *[
        "2020-1-1 customer:",
        "2020-1-1 customer:C1 rating: 3",
        "title: customer: is king",
    ],
]


def write_tables(output_dir, tables):
    """Write all tables as Parquet, empty if not in ``tables``. Requires an active SparkSession."""
    for name, ddl in SCHEMAS.items():
        schema = to_arrow_schema(StructType.fromDDL(ddl))
        rows = [dict(zip(schema.names, row)) for row in tables.get(name, [])]
        pq.write_table(pa.Table.from_pylist(rows, schema), table_path(output_dir, name))
    return str(output_dir)
