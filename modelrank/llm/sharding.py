"""Cut documents into shards along a Hilbert curve over several metadata dimensions.

Each dimension is cut into ranges of about equal size.  The curve visits all cells of that
grid so that neighbours on it are close in every dimension.  Shards are equal runs of the
curve, so a filter on any of the dimensions leaves most shards out.
"""

from __future__ import annotations

from itertools import product

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from modelrank.llm.common import hash_position, running_totals


def hilbert_index(point: tuple[int, ...], bits: int) -> int:
    """Place of a grid point on the Hilbert curve, each coordinate having ``bits`` bits.

    Coordinates are turned bit by bit into the transposed index, which is then interleaved.
    """
    x, n = list(point), len(point)
    for level in reversed(range(1, bits)):
        low = (1 << level) - 1
        for i in range(n):
            if x[i] >> level & 1:
                x[0] ^= low
            else:
                swap = (x[0] ^ x[i]) & low
                x[0] ^= swap
                x[i] ^= swap
    for i in range(1, n):
        x[i] ^= x[i - 1]
    flip = 0
    for level in range(1, bits):
        if x[-1] >> level & 1:
            flip ^= (1 << level) - 1
    index = 0
    for level in reversed(range(bits)):
        for value in x:
            index = index << 1 | (value ^ flip) >> level & 1
    return index


def sortable(column: Column, kind: str) -> Column:
    """A number that orders as the column does; of a text, its first seven bytes count."""
    if kind == "string":
        prefix = F.rpad(F.hex(F.substring(F.encode(column, "utf-8"), 1, 7)), 14, "0")
        return F.coalesce(F.conv(prefix, 16, 10).cast("long"), F.lit(-1))
    return F.coalesce(column.cast("double"), F.lit(float("-inf")))


def shard_documents(docs: DataFrame, dimensions: list[str], shards: int, key: str = "doc_id", bits: int = 4) -> DataFrame:
    """Add ``curve``, ``shard`` (from 0) and ``slot``, a row's place in its shard (from 0).

    Sizes of shards differ by one row at most.  Documents of one cell follow each other by a
    hash of ``key``; rows that repeat a key are numbered in the order of all their values.
    Nulls sort before other values.  ``dimensions`` may hold two to four columns.
    """
    kinds = dict(docs.dtypes)
    numbers = {f"d{i}": sortable(F.col(name), kinds[name]) for i, name in enumerate(dimensions)}
    steps = [k / 2**bits for k in range(1, 2**bits)]
    cuts = docs.select(*[c.alias(n) for n, c in numbers.items()]).agg(*[F.percentile_approx(n, steps, 10_000).alias(n) for n in numbers]).first()
    cell = F.lit(0)
    for name, column in numbers.items():
        # Equal borders are one: a value that fills several ranges keeps to one of them.
        above = [F.when(column > F.lit(cut), 1).otherwise(0) for cut in cuts[name] or []]
        cell = cell * 2**bits + sum(above, F.lit(0))
    table = F.array(*[F.lit(hilbert_index(p, bits)) for p in product(range(2**bits), repeat=len(dimensions))])

    order = F.struct(*[F.col(f"`{c}`") for c in docs.columns if not kinds[c].startswith(("map", "variant"))])
    rows = docs.select(F.struct("*").alias("row"), F.get(table, cell.cast("int")).alias("curve"),
                       hash_position(F.col(key).cast("string")).alias("position"), order.alias("order"), F.lit(1).alias("one"))
    repeats = Window.partitionBy("curve", "position").orderBy("order")
    placed = running_totals(rows, ["curve"], "position", "one")
    # ``running`` counts all rows with the same position; step back within them.
    last = F.count("*").over(Window.partitionBy("curve", "position"))
    placed = placed.withColumn("place", F.col("running") - last + F.row_number().over(repeats) - 1)
    # One row for each cell of the grid.
    cells = rows.groupBy("curve").agg(F.count("*").alias("n"))
    before = Window.orderBy("curve").rowsBetween(Window.unboundedPreceding, -1)
    cells = cells.select("curve", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("start"), F.sum("n").over(Window.partitionBy()).alias("total"))
    placed = placed.join(F.broadcast(cells), "curve").withColumn("rank", F.col("place") + F.col("start"))
    shard = F.floor(F.col("rank") * shards / F.col("total"))
    first = F.ceil(F.col("shard") * F.col("total") / shards)
    placed = placed.withColumn("shard", shard.cast("int")).withColumn("slot", (F.col("rank") - first).cast("long"))
    taken = {"curve", "shard", "slot"}
    return placed.select(*[F.col("row").getField(c).alias(c) for c in docs.columns if c.lower() not in taken], "curve", "shard", "slot")


def write_shards(docs: DataFrame, path: str) -> None:
    """Write sharded documents as one folder for each shard, in the order of their slots."""
    docs.repartition("shard").sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(path)
