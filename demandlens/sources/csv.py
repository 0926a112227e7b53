"""The order-line extract as CSV files with a header row, as the sales system delivers it.

Fields are comma-separated; those that hold commas, quotes or line breaks are
quoted, with quotes inside doubled. Empty fields, quoted or not, are null. All
other text stays exactly as it is: spaces, leading zeros, and words such as ``NA``.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from demandlens.sources.order_lines import RAW_ORDER_LINES_SCHEMA


def snake_case(name: str) -> str:
    return re.sub(r"[^0-9a-z]+", "_", name.strip().lower()).strip("_")


def read_sales_csv(spark: SparkSession, path: str, encoding: str = "ISO-8859-1") -> DataFrame:
    """The CSV extract with the columns and types of the raw extract; no type is inferred.

    Columns are found by name, so ``Sub-Category`` is read as ``sub_category``.
    Those the files lack are null, and unknown ones pass through as text. A number
    that cannot be read fails the job and is not taken as missing; sales may be
    ``NaN``. Since a line break may stand inside quotes, a file is read by one
    task: a large extract should come in several files.
    """
    options = {"header": True, "encoding": encoding, "quote": '"', "escape": '"', "multiLine": True, "inferSchema": False}
    text = spark.read.options(**options).csv(path)
    text = text.toDF(*map(snake_case, text.columns))
    known = {f.name: f.dataType for f in RAW_ORDER_LINES_SCHEMA.fields}
    declared = [(F.col(name) if name in text.columns else F.lit(None)).cast(kind).alias(name) for name, kind in known.items()]
    return text.select(*declared, *[c for c in text.columns if c not in known])
