"""Generic relational operators on DataFrames."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarry.runtime import cut_lineage

ColumnLike = Column | str


def _col(c: ColumnLike) -> Column:
    return F.col(c) if isinstance(c, str) else c


def rollup_levels(df: DataFrame, dims: Sequence[str], sets: Sequence[Sequence[str]],
                  aggs: Sequence[Column], all_value: str = "all") -> DataFrame:
    """Aggregate ``df`` over chosen grouping sets of ``dims`` in one pass.

    A dimension left out of a set reads ``all_value``; the label comes from
    ``grouping()``, so a real null in the data is never mistaken for a rolled-up level.
    """
    gdf = df.groupingSets([[F.col(c) for c in s] for s in sets], *[F.col(d) for d in dims])
    res = gdf.agg(*aggs, *[F.grouping(d).alias(f"__g_{d}") for d in dims])
    for d in dims:
        res = res.withColumn(d, F.when(F.col(f"__g_{d}") == 1, F.lit(all_value)).otherwise(F.col(d)))
    return res.drop(*[f"__g_{d}" for d in dims])


def top_n_per_group(df: DataFrame, keys: Sequence[str], order: Sequence[Column], n: int,
                    rank_col: str = "rank") -> DataFrame:
    """First ``n`` rows of each group by ``order``; ties are cut, not kept.

    A filter on ``row_number`` plans as a window group limit, which also trims each
    partition before the shuffle.
    """
    w = Window.partitionBy(*keys).orderBy(*order) if keys else Window.orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w)).where(F.col(rank_col) <= n)


def pivot_zero_filled(df: DataFrame, keys: Sequence[str], pivot_col: str, values: Sequence,
                      agg: Column, names: Sequence[str]) -> DataFrame:
    """Rows to fixed columns: one column per value of ``pivot_col``, missing ones 0."""
    out = df.groupBy(*keys).pivot(pivot_col, list(values)).agg(agg)
    for v, name in zip(values, names):
        out = out.withColumnRenamed(str(v), name)
    return out.fillna(0, subset=list(names))


def with_dense_index(df: DataFrame, order: Sequence[Column], name: str = "idx",
                     partitions: int | None = None) -> DataFrame:
    """A dense zero-based row index in ``order``, computed without a single-task sort.

    Rows are range-partitioned and sorted within partitions; the staged table is
    checkpointed, per-partition counts (one number per partition) give each partition
    its offset, and each row adds its offset to its position in the partition.
    """
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    staged = (df.repartitionByRange(n, *order).sortWithinPartitions(*order)
              .withColumn("__pid", F.spark_partition_id())
              .withColumn("__mid", F.monotonically_increasing_id()))
    staged = cut_lineage(staged)
    counts = sorted((r["__pid"], r["count"]) for r in staged.groupBy("__pid").count().collect())
    offsets, acc = {}, 0
    for pid, cnt in counts:
        offsets[pid] = acc
        acc += cnt
    off_map = F.create_map(*[x for pid, o in offsets.items() for x in (F.lit(pid), F.lit(o))]) \
        if offsets else F.create_map(F.lit(0), F.lit(0))
    first_mid = F.shiftleft(F.col("__pid").cast("bigint"), 33)
    idx = F.try_element_at(off_map, F.col("__pid")) + (F.col("__mid") - first_mid)
    return staged.withColumn(name, idx.cast("bigint")).drop("__pid", "__mid")


def cogroup_lists(a: DataFrame, b: DataFrame, key: str, a_col: str, b_col: str,
                  a_name: str, b_name: str, distinct: bool = True) -> DataFrame:
    """Every key of either side with its two sorted value lists; a missing side is an
    empty list, never null."""
    agg = F.collect_set if distinct else F.collect_list
    la = a.groupBy(key).agg(F.sort_array(agg(a_col)).alias(a_name))
    lb = b.groupBy(key).agg(F.sort_array(agg(b_col)).alias(b_name))
    empty = F.array().cast("array<string>")
    return (la.join(lb, key, "full")
            .select(key, F.coalesce(a_name, empty).alias(a_name), F.coalesce(b_name, empty).alias(b_name)))


def hot_keys(df: DataFrame, key: str, fraction: float, k: int, seed: int = 17) -> DataFrame:
    """The ``k`` heaviest keys and their estimated share of rows, from a sample."""
    sample = df.select(key).sample(withReplacement=False, fraction=fraction, seed=seed)
    total = sample.select(F.count(F.lit(1))).scalar()
    counts = sample.groupBy(key).agg(F.count(F.lit(1)).alias("n"))
    ranked = top_n_per_group(counts, [], [F.col("n").desc(), F.col(key)], k)
    return ranked.select(F.col("rank").cast("int"), key, (F.col("n") / total).alias("est_share"))


def salted_aggregate(df: DataFrame, keys: Sequence[str], value: str, salts: int = 32) -> DataFrame:
    """Sum and count of ``value`` per key in two steps: first per (key, salt), then per
    key, so one hot key is spread over ``salts`` tasks."""
    salt = F.pmod(F.xxhash64(*[F.col(c) for c in df.columns]), F.lit(salts))
    partial = (df.withColumn("__salt", salt).groupBy(*keys, "__salt")
               .agg(F.sum(value).alias("__s"), F.count(F.lit(1)).alias("__n")))
    return partial.groupBy(*keys).agg(F.sum("__s").alias("sum"), F.sum("__n").alias("count"))


def range_join(points: DataFrame, ranges: DataFrame, point: str, lo: str, hi: str,
               bin_bits: int = 16, how: str = "left") -> DataFrame:
    """Match each point to the inclusive range ``lo <= point <= hi``.

    Ranges are exploded into the ``2**bin_bits``-wide bins they touch, so the match is an
    equi-join on the bin plus a ``between`` filter. For non-overlapping ranges the
    exploded table has at most (ranges + bins) rows.
    """
    rb = (ranges.withColumn("__bin", F.explode(F.sequence(F.shiftright(F.col(lo), bin_bits),
                                                           F.shiftright(F.col(hi), bin_bits)))))
    pb = points.withColumn("__bin", F.shiftright(F.col(point), bin_bits))
    cond = (pb["__bin"] == rb["__bin"]) & pb[point].between(rb[lo], rb[hi])
    return pb.join(rb, cond, how).drop(pb["__bin"]).drop(rb["__bin"])


def running_total(df: DataFrame, keys: Sequence[str], order: Sequence[ColumnLike], col: str,
                  name: str) -> DataFrame:
    w = (Window.partitionBy(*keys).orderBy(*[_col(o) for o in order])
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return df.withColumn(name, F.sum(col).over(w))


def null_safe_subtract(a: DataFrame, b: DataFrame) -> DataFrame:
    """Rows of ``a`` whose whole row does not occur in ``b``; duplicates of ``a`` stay."""
    cond = None
    for c in a.columns:
        e = a[c].eqNullSafe(b[c])
        cond = e if cond is None else cond & e
    return a.join(b, cond, "left_anti")


def salted_join(big: DataFrame, small: DataFrame, on: Sequence[str], n: int = 16,
                hot_keys: DataFrame | None = None, how: str = "inner") -> DataFrame:
    """Join that spreads skewed keys over ``n`` tasks; equal to the plain join.

    Rows of ``big`` get a salt from a hash of the whole row; rows of ``small`` are
    replicated once per salt. With ``hot_keys``, only those keys are salted and the rest
    join normally.
    """
    on = list(on)
    salt = F.pmod(F.xxhash64(*[F.col(c) for c in big.columns]), F.lit(n))
    reps = F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    if hot_keys is None:
        return (big.withColumn("__s", salt).join(small.withColumn("__s", reps), on + ["__s"], how).drop("__s"))
    hot = hot_keys.select(*on).distinct().withColumn("__hot", F.lit(True))
    b = big.join(F.broadcast(hot), on, "left")
    s = small.join(F.broadcast(hot), on, "left")
    hot_part = (b.where(F.col("__hot")).drop("__hot").withColumn("__s", salt)
                .join(s.where(F.col("__hot")).drop("__hot").withColumn("__s", reps), on + ["__s"], how).drop("__s"))
    cold_part = b.where(F.col("__hot").isNull()).drop("__hot").join(s.where(F.col("__hot").isNull()).drop("__hot"), on, how)
    return hot_part.unionByName(cold_part)


def skewed_lookup(rows: DataFrame, table: DataFrame, key: str, weight: str, parts: int = 1000) -> DataFrame:
    """``rows`` joined with ``table`` on ``key``, with even tasks whatever the share of a key.

    ``table`` has one row for each key, and ``weight`` says how many of ``rows`` have it. Fewer
    than ``parts`` keys can hold more than one of ``parts`` shares of all rows each: these are
    broadcast, and only the other keys are shuffled. ``rows`` is read twice; rows whose key is
    not in ``table`` are left out.
    """
    share = (table.agg(F.sum(weight)).first()[0] or 0) / parts
    heavy = F.broadcast(table.where(F.col(weight) > share))
    light = table.where(F.col(weight) <= share)
    return rows.join(heavy, key).unionByName(
        rows.join(heavy.select(key), key, "left_anti").join(light, key))


def even_join(a: DataFrame, b: DataFrame, on: str, parts: int | None = None) -> DataFrame:
    """The inner join of ``a`` and ``b`` on one column, with even tasks though a key is heavy on both sides.

    A key is heavy if it has more than one of ``parts`` shares of either side (default: four for
    each shuffle partition), so there are at most 2 * ``parts`` of them. The rows of a heavy key are
    cut into blocks on each side, by a hash of the whole row, and every two blocks meet in a task of
    their own. All other keys join as usual. Both sides are read several times: stage them first.
    """
    spark = a.sparkSession
    parts = parts or 4 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    sizes = cut_lineage(a.groupBy(on).agg(F.count("*").alias("na")).join(b.groupBy(on).agg(F.count("*").alias("nb")), on))
    na, nb = (a.count() / parts, b.count() / parts)
    heavy = sizes.where((F.col("na") > na) | (F.col("nb") > nb)).select(
        on, F.ceil(F.sqrt(F.col("na") / na)).alias("__na"), F.ceil(F.sqrt(F.col("nb") / nb)).alias("__nb"))
    if na == 0 or nb == 0 or heavy.isEmpty():
        return a.join(b, on)
    heavy = F.broadcast(heavy)

    def blocks(df: DataFrame, own: str, other: str) -> DataFrame:
        """Each row with its own block and, once for each, all blocks of the other side."""
        block = F.pmod(F.xxhash64(*[F.col(c) for c in df.columns]), F.col(own))
        return df.join(heavy, on).select(*df.columns, block.alias(f"_{own}"), F.explode(
            F.sequence(F.lit(0).cast("long"), F.col(other) - 1)).alias(f"_{other}"))
    met = blocks(a, "__na", "__nb").join(blocks(b, "__nb", "__na"), [on, "___na", "___nb"]).drop("___na", "___nb")
    light = [df.join(heavy, on, "left_anti") for df in (a, b)]
    return light[0].join(light[1], on).unionByName(met)


def null_key_join(a: DataFrame, b: DataFrame, on: str, keep_nulls: bool = True, how: str = "left") -> DataFrame:
    """Join where null keys never meet: they are set aside instead of all landing in one
    task, then kept (for outer joins) or dropped."""
    joined = a.where(F.col(on).isNotNull()).join(b, on, how)
    if not keep_nulls:
        return joined
    nulls = a.where(F.col(on).isNull())
    for c in b.columns:
        if c != on and c not in nulls.columns:
            nulls = nulls.withColumn(c, F.lit(None).cast(b.schema[c].dataType))
    return joined.unionByName(nulls.select(*joined.columns))


def zip_rows(a: DataFrame, b: DataFrame, order_a: Sequence[Column], order_b: Sequence[Column]) -> DataFrame:
    """Pair two equal-length inputs by position: dense indexes, then an equi-join."""
    ia = with_dense_index(a, order_a, "__i")
    ib = with_dense_index(b, order_b, "__i")
    return ia.join(ib, "__i").drop("__i")


def group_concat_counts(df: DataFrame, keys: Sequence[str], col: str, sep: str = "|") -> DataFrame:
    """Per group, ``value=count`` for each distinct value, sorted and joined with ``sep``."""
    per = df.groupBy(*keys, col).agg(F.count(F.lit(1)).alias("__c"))
    packed = per.groupBy(*keys).agg(F.sort_array(F.collect_list(F.struct(col, "__c"))).alias("__p"))
    text = F.array_join(F.transform("__p", lambda x: F.concat(x[col].cast("string"), F.lit("="), x["__c"].cast("string"))), sep)
    return packed.select(*keys, text.alias(f"{col}_counts"))


def flatten_nested(df: DataFrame, col: str) -> DataFrame:
    """Struct fields to columns, or an array of structs to one row per element."""
    dt = df.schema[col].dataType
    others = [c for c in df.columns if c != col]
    if dt.typeName() == "array":
        return df.select(*others, F.inline(F.col(col)))
    return df.select(*others, f"{col}.*")


def lateral_view(df: DataFrame, *generators: tuple[str, str]) -> DataFrame:
    """Table functions beside ordinary columns: each (column, alias) is exploded in turn,
    so several generators multiply; a map gives ``alias_key`` and ``alias_value``."""
    out = df
    for col, alias in generators:
        if out.schema[col].dataType.typeName() == "map":
            out = out.select("*", F.explode(F.col(col)).alias(f"{alias}_key", f"{alias}_value"))
        else:
            out = out.select("*", F.explode(F.col(col)).alias(alias))
    return out
