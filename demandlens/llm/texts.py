"""Running a function over the whole texts of a table, batch by batch, inside Spark tasks."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_ROWS_AT_ONCE = 1_000
_SHARES = 1_000_000

TextFunction = Callable[[list[str | None]], Mapping[str, Sequence]]


def map_texts(docs: DataFrame, kept: Mapping[str, Column], text_col: str, start: Callable[[], TextFunction], fields: str) -> DataFrame:
    """The ``kept`` columns of each row beside what a function makes of its text.

    ``start()`` runs once per task and returns the function from a list of texts
    to named value lists; ``fields`` declares these as DDL. Other columns of
    ``docs`` are not read, so their names cannot clash.
    """
    chosen = docs.select(*(c.alias(name) for name, c in kept.items()), F.col(text_col).cast("string").alias("__text"))
    head = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in chosen.schema.fields[:-1])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        function = start()
        for batch in batches:
            for at in range(0, batch.num_rows, _ROWS_AT_ONCE):
                part = batch.slice(at, _ROWS_AT_ONCE)
                made = function(part.column(part.num_columns - 1).to_pylist())
                yield pa.RecordBatch.from_arrays([*part.columns[:-1], *map(pa.array, made.values())], [*part.schema.names[:-1], *made])

    return chosen.mapInArrow(run, f"{head}, {fields}")


def in_fold(id_col: str, folds: int, fold: int) -> Column:
    """Whether the checksum of an id falls into ``fold``; a null id does, so that it is never learned from."""
    return F.coalesce(F.crc32(F.col(id_col).cast("string")) % folds == fold, F.lit(True))


def labelled_texts(docs: DataFrame, labelled: DataFrame, per_class: int, id_col: str = "doc_id", text_col: str = "text") -> tuple[list, list, dict]:
    """About ``per_class`` texts of each label for training, their labels, and the number of rows of each label.

    ``labelled`` holds ``id_col`` and ``label``. Rows are taken by a hash of
    their id, so the same rows are chosen on any cluster and, however many there
    are, at most about ``per_class`` per label reach the driver. The ids chosen
    are as few, which bounds the broadcast.
    """
    labelled = labelled.where(F.col("label").isNotNull() & F.col(id_col).isNotNull()).select(id_col, "label")
    counts = {r.label: r.n for r in labelled.groupBy("label").agg(F.count("*").alias("n")).collect()}
    if not counts:
        return [], [], {}
    share = F.create_map(*(F.lit(x) for k, n in counts.items() for x in (k, min(_SHARES, -(-per_class * _SHARES // n)))))
    ids = labelled.where(F.pmod(F.xxhash64(F.col(id_col).cast("string")), F.lit(_SHARES)) < share[F.col("label")]).dropDuplicates([id_col])
    rows = (
        docs.select(F.col(id_col), F.col(text_col).cast("string").alias("text"))
        .join(F.broadcast(ids), id_col)
        .select(id_col, "label", "text")
        .toArrow()
        .sort_by(id_col)
        .to_pydict()
    )
    return rows["text"], rows["label"], counts


def keep_texts(docs: DataFrame, text_col: str, start: Callable[[], Callable[[list[str | None]], Sequence[bool]]]) -> DataFrame:
    """The rows of ``docs``, with all their columns, whose text a function accepts. No row is shuffled."""
    at_column = docs.columns.index(text_col)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        accept = start()
        for batch in batches:
            for at in range(0, batch.num_rows, _ROWS_AT_ONCE):
                part = batch.slice(at, _ROWS_AT_ONCE)
                yield part.filter(pa.array(accept(part.column(at_column).to_pylist()), pa.bool_()))

    return docs.mapInArrow(run, docs.schema)
