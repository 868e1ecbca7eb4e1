"""Data-quality profiles of a report: shape, nulls, duplicates, types, distributions.

Every profile is one or a few aggregates over the whole input; wide profiles
compute all columns in a single pass and then unpivot the one-row result.
Scalar statistics that parameterise a later pass (histogram edges, kernel
bandwidth) are fetched as one small row, never as data.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bazaar.functions import parse_int, parse_loose_date, parse_number, value_kind
from bazaar.functions.digests import row_digest
from bazaar.operators.joins import broadcast_if_small
from bazaar.operators.quantiles import count_values, exact_quantiles


def _unpivot_row(df: DataFrame, names: list[str], fields: list[str], label: str = "column") -> DataFrame:
    """Turn a one-row frame with ``<name>__<field>`` columns into one row per name."""
    rows = F.array(
        *[
            F.struct(F.lit(n).alias(label), *[F.col(f"{n}__{f}").alias(f) for f in fields])
            for n in names
        ]
    )
    return df.select(F.inline(rows))


def table_shape(df: DataFrame) -> DataFrame:
    """Row count and column count."""
    return df.agg(F.count(F.lit(1)).alias("rows"), F.lit(len(df.columns)).cast("int").alias("columns"))


def _long_form(df: DataFrame, cols: list[str]) -> DataFrame:
    """One (column, value-as-text) row per cell, generated inside each task."""
    cells = F.array(*[F.struct(F.lit(c).alias("column"), F.col(c).cast("string").alias("value")) for c in cols])
    return df.select(F.inline(cells))


def column_profile(df: DataFrame, approximate: bool = False, sketch_size: int = 14) -> DataFrame:
    """One row per column: dtype, non-null, null and distinct non-null counts.

    The exact profile unpivots cells inside each task and collapses repeated
    (column, value) pairs with a partial aggregate, so the shuffle carries distinct
    values only. ``approximate`` keeps one sketch of 2 ** ``sketch_size`` cells per
    column instead (a standard error under 1%) and shuffles nothing else.
    """
    cols = df.columns
    if approximate:
        unique = "unique_count_approx"
        aggs = []
        for c in cols:
            # sketches skip empty text, so a letter goes before each value
            sketch = F.hll_sketch_agg(F.concat(F.lit("v"), F.col(c).cast("string")), sketch_size)
            aggs += [
                F.count(c).alias(f"{c}__non_null_count"),
                F.count_if(F.col(c).isNull()).alias(f"{c}__null_count"),
                F.coalesce(F.hll_sketch_estimate(sketch), F.lit(0)).alias(f"{c}__{unique}"),
            ]
        prof = _unpivot_row(df.agg(*aggs), cols, ["non_null_count", "null_count", unique])
    else:
        unique = "unique_count"
        pairs = _long_form(df, cols).groupBy("column", "value").agg(F.count(F.lit(1)).alias("n"))
        prof = pairs.groupBy("column").agg(
            F.coalesce(F.sum(F.when(F.col("value").isNotNull(), F.col("n"))), F.lit(0)).cast("bigint").alias("non_null_count"),
            F.coalesce(F.sum(F.when(F.col("value").isNull(), F.col("n"))), F.lit(0)).cast("bigint").alias("null_count"),
            F.count("value").alias(unique),
        )
    types = {f.name: f.dataType.simpleString() for f in df.schema.fields}
    dtype = F.create_map(*[x for c in cols for x in (F.lit(c), F.lit(types[c]))])
    return prof.select("column", dtype[F.col("column")].alias("dtype"), "non_null_count", "null_count", unique)


def missing_report(df: DataFrame) -> DataFrame:
    """NULL count and percentage of rows for each column that has any."""
    cols = df.columns
    one = df.agg(
        F.count(F.lit(1)).alias("_rows"),
        *[F.count_if(F.col(c).isNull()).alias(f"{c}__missing_count") for c in cols],
    )
    rows = F.array(
        *[F.struct(F.lit(c).alias("column"), F.col(f"{c}__missing_count").alias("missing_count")) for c in cols]
    )
    long = one.select("_rows", F.inline(rows))
    return (
        long.where(F.col("missing_count") > 0)
        .select(
            "column",
            "missing_count",
            (F.lit(100.0) * F.col("missing_count") / F.col("_rows")).alias("missing_pct"),
        )
        .orderBy(F.col("missing_count").desc(), F.col("column"))
    )


def duplicate_counts(df: DataFrame, key_sets: dict[str, list[str]]) -> DataFrame:
    """Surplus rows (all but one per group, NULLs equal) for each named key set.

    One scan and one shuffle serve all key sets. Rows are shuffled by their keys only. For the key sets of all columns used, two
    64-bit hashes stand for the row.
    """
    used = [c for c in df.columns if any(c in keys for keys in key_sets.values())]
    widest = [name for name, keys in key_sets.items() if set(keys) == set(used)]
    shared = [c for c in used if any(c in keys for name, keys in key_sets.items() if name not in widest)]
    types = {f.name: f.dataType for f in df.schema.fields}
    digest = {f"_digest_{i}": value for i, value in enumerate(row_digest(used))}

    def key_of(name: str) -> Column:
        keys = digest if name in widest else key_sets[name]
        values = [(F.col(c) if c in keys else F.lit(None).cast(types.get(c, "long"))).alias(f"_{c}") for c in [*shared, *digest]]
        return F.struct(F.lit(name).alias("_check"), *values)

    rows = df.select(*shared, *[value.alias(name) for name, value in digest.items()])
    keyed = rows.select(F.inline(F.array(*[key_of(name) for name in key_sets])))
    surplus = keyed.groupBy(*keyed.columns).agg((F.count(F.lit(1)) - 1).alias("_surplus"))
    one = surplus.agg(
        *[
            F.coalesce(F.sum(F.when(F.col("_check") == name, F.col("_surplus"))), F.lit(0)).alias(f"{name}__duplicate_count")
            for name in key_sets
        ]
    )
    return _unpivot_row(one, list(key_sets), ["duplicate_count"], label="check")


def duplicate_rows(df: DataFrame, keys: list[str], order_by: list[str]) -> DataFrame:
    """Every row whose key (NULLs equal) occurs more than once, with the group size.

    Group sizes come from a partial aggregate; only the repeated keys are
    joined back (broadcast when their counted number allows), so no group is
    ever gathered into one task.
    """
    renamed = {k: f"_key_{i}" for i, k in enumerate(keys)}
    sizes = (
        df.groupBy(*keys)
        .agg(F.count(F.lit(1)).alias("key_rows"))
        .where(F.col("key_rows") > 1)
        .select(*[F.col(k).alias(v) for k, v in renamed.items()], "key_rows")
    )
    sizes = broadcast_if_small(sizes)
    cond = [F.col(k).eqNullSafe(F.col(v)) for k, v in renamed.items()]
    joined = df.join(sizes, cond, "inner").select(*df.columns, "key_rows")
    return joined.orderBy(*[F.col(c).asc_nulls_first() for c in order_by])


def date_audit(df: DataFrame, column: str = "date") -> DataFrame:
    """Earliest and latest parsed date and the number of texts that fail to parse."""
    d = parse_loose_date(column)
    return df.agg(
        F.min(d).alias("min_date"),
        F.max(d).alias("max_date"),
        F.count_if(d.isNull()).alias("failed"),
    )


def value_type_profile(df: DataFrame, columns: list[str]) -> DataFrame:
    """Rows per column and kind of value its text holds."""
    kinds = F.array(*[F.struct(F.lit(c).alias("column"), value_kind(c).alias("value_type")) for c in columns])
    return (
        df.select(F.inline(kinds))
        .groupBy("column", "value_type")
        .agg(F.count(F.lit(1)).alias("rows"))
    )


def describe_numeric(df: DataFrame, columns: list[str], approximate: bool = False) -> DataFrame:
    """Count, mean, sample deviation, min, quartiles and max per numeric column, NULLs ignored.

    Exact quartiles interpolate between closest ranks; ``approximate`` returns
    observed values within 0.01% rank error in fixed memory, beside the count.
    """
    numbers = [F.col(c).cast("double") for c in columns]
    if approximate:
        aggs = [F.struct(F.lit(c), F.count(x), F.percentile_approx(x, [0.25, 0.5, 0.75], 10000)) for c, x in zip(columns, numbers)]
        one = df.agg(F.array(*aggs).alias("found")).selectExpr("inline(found) AS (column, count, q)")
        return one.select("column", "count", *(F.col("q")[i].alias(f"q{25 * (i + 1)}") for i in range(3)))
    measures = {"count": F.count, "mean": F.avg, "std": F.stddev_samp, "min": F.min, "max": F.max}
    one = df.agg(*(measure(x).alias(f"{c}__{name}") for c, x in zip(columns, numbers) for name, measure in measures.items()))
    values = F.inline(F.array(*(F.struct(F.lit(c).alias("column"), x.alias("value")) for c, x in zip(columns, numbers))))
    quartiles = exact_quantiles(count_values(df.select(values), ["column"], "value"), ["column"], "value", [0.25, 0.5, 0.75])
    found = _unpivot_row(one, columns, list(measures)).join(F.broadcast(quartiles), "column", "left")
    quarters = [F.col("quantiles")[i].alias(f"q{25 * (i + 1)}") for i in range(3)]
    return found.select("column", "count", "mean", "std", "min", *quarters, "max")


def nulls_by_group(df: DataFrame, missing: Column, by: str) -> DataFrame:
    """Rows matching ``missing`` counted per group (NULL group kept), most first."""
    return (
        df.where(missing)
        .groupBy(by)
        .agg(F.count(F.lit(1)).alias("rows"))
        .orderBy(F.col("rows").desc(), F.col(by).asc_nulls_first())
    )


def value_counts(df: DataFrame, column: str) -> DataFrame:
    """Frequency of each non-null value, most frequent first."""
    return (
        df.where(F.col(column).isNotNull())
        .groupBy(column)
        .agg(F.count(F.lit(1)).alias("rows"))
        .orderBy(F.col("rows").desc(), F.col(column))
    )


def spelling_variants(df: DataFrame, column: str) -> DataFrame:
    """Exact spellings of a text column grouped by their trimmed lower-case form,
    with rows per spelling, for keys that have more than one spelling."""
    key = F.lower(F.trim(F.col(column)))
    counts = (
        df.where(F.col(column).isNotNull())
        .groupBy(key.alias(f"{column}_key"), F.col(column))
        .agg(F.count(F.lit(1)).alias("rows"))
    )
    spellings = counts.groupBy(f"{column}_key").agg(F.count(F.lit(1)).alias("_spellings"))
    return (
        counts.join(spellings.where(F.col("_spellings") > 1), f"{column}_key")
        .drop("_spellings")
        .orderBy(f"{column}_key", F.col("rows").desc(), column)
    )


def distinct_values(df: DataFrame, column: str, limit: int = 10) -> DataFrame:
    """The ``limit`` lowest distinct non-null values (by code point for text), ranked."""
    lowest = df.select(column).where(F.col(column).isNotNull()).distinct().orderBy(column).limit(limit)
    return lowest.select(column, F.row_number().over(_single_order(column)).cast("int").alias("rank"))


def _single_order(*cols):
    """Ordering for ranking an already-limited handful of rows."""
    return Window.orderBy(*cols)


def group_revenue(df: DataFrame, by: str, amount: Column, qty: Column | None = None) -> DataFrame:
    """Lines with an order id, (quantity,) revenue and mean amount per group, on raw rows.

    ``amount`` already counts a missing value as 0; the mean divides by all rows.
    """
    aggs = [F.count("order_id").alias("order_lines")]
    if qty is not None:
        aggs.append(F.coalesce(F.sum(qty), F.lit(0)).cast("bigint").alias("qty"))
    aggs += [F.sum(amount).alias("revenue"), F.avg(amount).alias("avg_amount")]
    return df.groupBy(by).agg(*aggs)


def top_groups(df: DataFrame, by: str, amount: Column, k: int = 15) -> DataFrame:
    """The ``k`` groups (NULL included) with the highest revenue, ranked; ties by key, NULL last."""
    groups = df.groupBy(by).agg(F.count("order_id").alias("order_lines"), F.sum(amount).alias("revenue"))
    order = [F.col("revenue").desc_nulls_last(), F.col(by).asc_nulls_last()]
    top = groups.orderBy(*order).limit(k)
    return top.select(
        F.row_number().over(_single_order(*order)).cast("int").alias("rank"), by, "order_lines", "revenue"
    )


def crosstab_share(df: DataFrame, row: str, col: str) -> DataFrame:
    """Percentage of each ``col`` value within each ``row`` value; absent pairs are 0.

    Rows are counted per pair first. The list of all ``col`` values comes from that small
    table, as a subquery, and fills in the pairs that don't occur.
    """
    kept = df.where(F.col(row).isNotNull() & F.col(col).isNotNull())
    counts = kept.groupBy(F.col(row).alias("r"), F.col(col).alias("c")).agg(F.count(F.lit(1)).alias("n"))
    values = counts.agg(F.collect_set("c")).scalar()
    found = F.map_from_entries(F.collect_list(F.struct("c", "n")))
    rows = counts.groupBy("r").agg(F.sum("n").alias("total"), found.alias("found"))
    pairs = rows.select("r", "total", "found", F.explode(values).alias("c"))
    share = F.lit(100.0) * F.coalesce(F.try_element_at("found", F.col("c")), F.lit(0)) / F.col("total")
    return pairs.select(F.col("r").alias(row), F.col("c").alias(col), share.alias("share_pct"))


def histogram(df: DataFrame, column: str, bins: int = 40) -> DataFrame:
    """Equal-width bins from the minimum to the maximum, every bin listed.

    Bin b holds lo + (b-1)*w <= v < lo + b*w; the maximum falls in the last bin;
    a constant column puts every value in bin 1.
    """
    spark = df.sparkSession
    x = F.col(column).cast("double")
    vals = df.select(x.alias("v")).where(F.col("v").isNotNull())
    lo, hi = vals.agg(F.min("v"), F.max("v")).first()
    schema = "bin int, lower double, upper double, rows bigint"
    if lo is None:
        return spark.createDataFrame([], schema)
    width = (hi - lo) / bins
    if width > 0:
        b = F.least(F.floor((F.col("v") - F.lit(lo)) / F.lit(width)).cast("int") + 1, F.lit(bins))
    else:
        b = F.lit(1)
    counts = vals.groupBy(b.alias("bin")).agg(F.count(F.lit(1)).alias("rows"))
    grid = spark.range(1, bins + 1).select(F.col("id").cast("int").alias("bin"))
    return (
        grid.join(counts, "bin", "left")
        .select(
            "bin",
            (F.lit(lo) + (F.col("bin") - 1) * F.lit(width)).alias("lower"),
            (F.lit(lo) + F.col("bin") * F.lit(width)).alias("upper"),
            F.coalesce("rows", F.lit(0)).cast("bigint").alias("rows"),
        )
        .orderBy("bin")
    )


def density(df: DataFrame, column: str, points: int = 200) -> DataFrame:
    """Gaussian kernel density with Scott's bandwidth on an even grid from min to max.

    Values are first collapsed to (value, count) by a partial aggregate, so the
    kernel is evaluated once per distinct value and grid point; the per-point
    sums are again partial aggregates, and only 200 rows per task are shuffled.
    """
    spark = df.sparkSession
    vals = df.select(F.col(column).cast("double").alias("v")).where(F.col("v").isNotNull())
    n, s, lo, hi = vals.agg(F.count("v"), F.stddev_samp("v"), F.min("v"), F.max("v")).first()
    schema = "point int, x double, density double"
    if n is None or n < 2 or not s or s == 0:
        return spark.createDataFrame([], schema)
    h = s * n ** (-1.0 / 5.0)
    step = (hi - lo) / (points - 1)
    xs = [lo + k * step for k in range(points)]
    xs[-1] = hi
    norm = 1.0 / (n * h * math.sqrt(2.0 * math.pi))
    grid = F.array(*[F.struct(F.lit(k).alias("point"), F.lit(x).alias("x")) for k, x in enumerate(xs)])
    weights = vals.groupBy("v").agg(F.count(F.lit(1)).alias("w"))
    z = (F.col("x") - F.col("v")) / F.lit(h)
    kernel = F.col("w") * F.exp(F.lit(-0.5) * z * z)
    return (
        weights.select("v", "w", F.inline(grid))
        .groupBy("point", "x")
        .agg((F.sum(kernel) * F.lit(norm)).alias("density"))
        .select(F.col("point").cast("int"), "x", "density")
        .orderBy("point")
    )


def sort_rows(df: DataFrame, keys: list[tuple[str, bool]]) -> DataFrame:
    """Global sort on (column, ascending) pairs; NULL first when ascending and last
    when descending, stated explicitly rather than left to defaults."""
    return df.orderBy(
        *[F.col(c).asc_nulls_first() if asc else F.col(c).desc_nulls_last() for c, asc in keys]
    )


def preview(df: DataFrame, columns: list[str], n: int = 5, order_by: list[str] | None = None) -> DataFrame:
    """Chosen columns of the first ``n`` rows in a given order."""
    out = df.select(*columns)
    if order_by:
        out = out.orderBy(*order_by)
    return out.limit(n)


def read_numbers(df: DataFrame, columns: list[str], ints: tuple[str, ...] = ()) -> DataFrame:
    """Numbers read from text columns (missing for anything that is not a number)."""
    return df.select(*[(parse_int(c) if c in ints else parse_number(c)).alias(c) for c in columns])
