"""Running totals and hash products within groups of any size, computed in Spark.

Rows are sorted across partitions, so one large group may span many of them.
Every partition first works alone. One small row for each partition then
tells what the group at its beginning has gathered before it.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logloom.session import ensure_checkpoint_dir

#: Sums stay below this, and hashes are taken modulo this prime.
PRIME = (1 << 61) - 1


def running(rows: DataFrame, group: str, order: Sequence[Column], values: dict[str, int]) -> DataFrame:
    """`rows` with position (from 1) and, for each column of `values`, its running product in its place.

    `values` maps columns of whole numbers to bases. A running product is the
    one before times the base, plus the value, modulo PRIME; base 1 gives
    running sums. Rows that tie in the first column of `order` stay in one
    partition. The product of two stretches in a row follows from those of
    each (`joined`), so no stretch is ever read again. Rows need a group.
    """
    ensure_checkpoint_dir(rows.sparkSession)
    names, bases = [*values], [*values.values()]
    schema = rows.select(*[F.col(c).cast("long").alias(c) if c in values else F.col(c) for c in rows.columns]).schema
    schema = ", ".join([*(f"`{f.name}` {f.dataType.simpleString()}" for f in schema), "position long, place int"])

    def alone(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        place, current, state, position = TaskContext.get().partitionId(), None, [0] * len(bases), 0
        for batch in batches:
            found: list[list[int]] = [[] for _ in range(len(bases) + 1)]
            for key, *row in zip(batch[group].to_pylist(), *(batch[c].to_pylist() for c in names), strict=True):
                if key != current:
                    current, state, position = key, [0] * len(bases), 0
                state, position = [(s * b + v) % PRIME for s, b, v in zip(state, bases, row, strict=True)], position + 1
                for column, value in zip(found, [*state, position], strict=True):
                    column.append(value)
            columns = [pa.array(found[names.index(c)], pa.int64()) if c in values else batch[c] for c in batch.schema.names]
            columns += [pa.array(found[-1], pa.int64()), pa.array([place] * len(batch), pa.int32())]
            yield pa.RecordBatch.from_arrays(columns, [*batch.schema.names, "position", "place"])

    local = rows.repartitionByRange(group, order[0]).sortWithinPartitions(group, *order).mapInArrow(alone, schema).checkpoint()
    ends = local.groupBy("place").agg(F.min(group).alias("first"), F.max(F.struct(group, "position", *names)).alias("last")).orderBy("place")
    before: dict[int, tuple] = {}
    gathered: tuple = (None, 0, *[0] * len(bases))
    for place, first, last in ends.collect():
        if first == gathered[0]:
            before[place] = gathered
        last = tuple(last)
        if last[0] == gathered[0]:
            products = (joined(s, t, b, last[1]) for s, t, b in zip(gathered[2:], last[2:], bases, strict=True))
            last = (last[0], gathered[1] + last[1], *products)
        gathered = last
    if not before:
        return local.drop("place")

    def together(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            columns = {c: batch[c].to_pylist() for c in [*names, "position"]}
            for i, (place, key) in enumerate(zip(batch["place"].to_pylist(), batch[group].to_pylist(), strict=True)):
                if place in before and before[place][0] == key:
                    _, length, *products = before[place]
                    for c, base, product in zip(names, bases, products, strict=True):
                        columns[c][i] = joined(product, columns[c][i], base, columns["position"][i])
                    columns["position"][i] += length
            yield pa.RecordBatch.from_arrays([pa.array(columns[c], pa.int64()) if c in columns else batch[c] for c in batch.schema.names], batch.schema.names)

    return local.mapInArrow(together, schema).drop("place")


def joined(first: int, second: int, base: int, length: int) -> int:
    """The running product over two stretches, of which the second has `length` rows."""
    return (first * pow(base, length, PRIME) + second) % PRIME
