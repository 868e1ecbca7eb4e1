"""Cleaning operators: names, types, defaults, survivors, and row rejection.

Each operator is a lazy ``DataFrame -> DataFrame`` built from Spark's own
expressions. The sales report's rules are collected in ``CleaningSpec``.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from bazaar.functions import (
    b2b_flag,
    has_promotion,
    is_cancelled,
    normalized_status,
    parse_code,
    parse_int,
    parse_number,
    parse_report_date,
)
from bazaar.schema import ADDRESS_COLUMNS, LINE_KEY, SILVER_COLUMNS, normalize_name
from bazaar.sources.storage import shared_root

# Hashes of repeated keys are sent to all tasks up to this many, at about 60 bytes each.
MOST_REPEATED_KEYS = 8_000_000


@dataclass(frozen=True)
class CleaningSpec:
    """How the sales report becomes silver."""

    date_columns: tuple[str, ...] = ("date",)
    int_columns: tuple[str, ...] = ("qty",)
    double_columns: tuple[str, ...] = ("amount",)
    code_columns: tuple[str, ...] = ("ship_postal_code",)
    defaults: dict = field(
        default_factory=lambda: {
            "amount": 0.0,
            "currency": "INR",
            "courier_status": "Unknown",
            "status": "Unknown",
        }
    )
    drop: tuple[str, ...] = ("unnamed_22", "landed_at", "ingest_timestamp", "ingest_batch")
    key: tuple[str, ...] = tuple(LINE_KEY)
    survivor_order: tuple[str, ...] = ("index",)
    partition_by: tuple[str, ...] = ("category",)
    columns: tuple[str, ...] = tuple(SILVER_COLUMNS)


SALES_SPEC = CleaningSpec()


def normalize_columns(df: DataFrame) -> DataFrame:
    """Rename every column by the header rule in one projection; an empty or
    colliding name raises."""
    names = [normalize_name(c) for c in df.columns]
    if any(not n for n in names):
        raise ValueError(f"a column name normalises to nothing: {df.columns}")
    if len(set(names)) != len(names):
        raise ValueError(f"column names collide after normalising: {names}")
    return df.toDF(*names)


def parse_dates(df: DataFrame, columns) -> DataFrame:
    """Replace 'MM-dd-yy' text by a date; unparseable text gives NULL and the row stays."""
    return df.withColumns({c: parse_report_date(c) for c in columns if c in df.columns})


def cast_columns(df: DataFrame, int_columns=(), double_columns=()) -> DataFrame:
    """Numbers written as text to int (truncated) or double; other text gives NULL."""
    casts = {c: parse_int(c) for c in int_columns if c in df.columns}
    casts.update({c: parse_number(c) for c in double_columns if c in df.columns})
    return df.withColumns(casts)


def normalize_code(df: DataFrame, columns) -> DataFrame:
    """Identifiers read as floats back to digits: '400081.0' -> '400081'."""
    return df.withColumns({c: parse_code(c) for c in columns if c in df.columns})


def fill_defaults(df: DataFrame, defaults: dict) -> DataFrame:
    """NULL (and NaN, for floating columns) becomes the given default."""
    types = {f.name: f.dataType for f in df.schema.fields}
    filled = {}
    for c, v in defaults.items():
        if c not in types:
            continue
        value: Column = F.col(c)
        if isinstance(types[c], (T.DoubleType, T.FloatType)):
            value = F.nanvl(value, F.lit(None).cast(types[c]))
        filled[c] = F.coalesce(value, F.lit(v).cast(types[c]))
    return df.withColumns(filled)


def drop_columns(df: DataFrame, names) -> DataFrame:
    """Remove columns; absent names are ignored."""
    return df.drop(*names)


def _fixed_width(kind: T.DataType) -> bool:
    return isinstance(kind, (T.IntegralType, T.FractionalType, T.DateType, T.TimestampType, T.BooleanType)) and not isinstance(
        kind, T.DecimalType
    )


def deduplicate(df: DataFrame, keys, order_by=(), descending: bool = False, ties_are_copies: bool = False) -> DataFrame:
    """One row per key (NULL keys equal), the survivor being the first by ``order_by``
    (the last when ``descending``), all remaining columns breaking ties.

    Written as an aggregate of ``min``/``max`` over a struct, not a window: the
    partial aggregate collapses a hot key inside each task before the shuffle,
    so a key holding a large share of the rows never lands whole in one task.

    Where ``ties_are_copies``, no column has to break ties. Numbers and dates are then picked one by
    one by the lowest whole number in ``order_by``, which Spark does by hashing instead of sorting.
    """
    keys = list(keys)
    rest = [c for c in df.columns if c not in keys]
    types = {f.name: f.dataType for f in df.schema.fields}
    if (
        ties_are_copies
        and not descending
        and len(order_by) == 1
        and isinstance(types[order_by[0]], (T.IntegerType, T.LongType))
        and all(_fixed_width(types[c]) for c in rest)
    ):
        # a missing number comes first, as it does in a struct
        place = F.coalesce(F.col(order_by[0]).cast("long"), F.lit(-(2**63)))
        return df.groupBy(*keys).agg(*[F.min_by(c, place).alias(c) for c in rest]).select(*df.columns)
    ordered = [c for c in order_by] + [c for c in rest if c not in order_by]
    packed = F.struct(*[F.col(c) for c in ordered])
    pick = F.max(packed) if descending else F.min(packed)
    survivors = df.groupBy(*keys).agg(pick.alias("_survivor"))
    return survivors.select(*keys, "_survivor.*").select(*df.columns)


def split_repeated(df: DataFrame, keys) -> tuple[DataFrame, DataFrame]:
    """``df`` in two parts: rows whose key (NULLs equal) no other row has, and all rows that may share theirs.

    Only a hash of each key is shuffled, not the rows. Different keys with the same hash count as shared, so the
    second part still has to be compared by key. With very many repeated keys it holds all rows.
    """
    shared_root(df.sparkSession)
    hashed = F.xxhash64(*keys)
    repeated = df.groupBy(hashed.alias("_key_hash")).count().where("count > 1").select("_key_hash").checkpoint()
    if repeated.count() > MOST_REPEATED_KEYS:
        return df.limit(0), df
    same = hashed == F.col("_key_hash")
    return df.join(F.broadcast(repeated), same, "left_anti"), df.join(F.broadcast(repeated), same, "left_semi")


def type_report(df: DataFrame, spec: CleaningSpec = SALES_SPEC) -> DataFrame:
    """Cast, normalise codes, fill defaults and drop columns, without deduplicating."""
    out = parse_dates(df, spec.date_columns)
    out = cast_columns(out, spec.int_columns, spec.double_columns)
    out = normalize_code(out, spec.code_columns)
    out = fill_defaults(out, spec.defaults)
    return drop_columns(out, spec.drop)


def silver_rows(bronze: DataFrame, spec: CleaningSpec = SALES_SPEC, columns=None) -> DataFrame:
    """Typed, filled bronze rows, one per order line, the lowest index surviving.

    ``columns`` limits the output to the silver columns a consumer needs. They
    are chosen before deduplication: the survivor is decided by the key and
    ``index`` alone (rows tied on index are identical), so the result is the
    same, while the scan and the shuffle carry only those columns. Whole rows are
    wide, so only those that share their key with another row are shuffled.
    """
    wanted = list(spec.columns) if columns is None else [c for c in spec.columns if c in set(columns)]
    carried = list(dict.fromkeys([*spec.key, *spec.survivor_order, *wanted]))

    def survivors(rows: DataFrame) -> DataFrame:
        typed = type_report(rows, spec).select(*carried)
        return deduplicate(typed, spec.key, spec.survivor_order, ties_are_copies=True).select(*wanted)

    if columns is not None:
        return survivors(bronze)
    single, repeated = split_repeated(bronze, spec.key)
    return type_report(single, spec).select(*wanted).unionByName(survivors(repeated))


def keep_latest(bronze: DataFrame, spec: CleaningSpec = SALES_SPEC, ts: str = "landed_at", columns=None) -> DataFrame:
    """Silver whose survivor is the most recently landed version of each line
    (highest index on a tie), so later status updates win. ``columns`` limits
    the output as in ``silver_rows``."""
    wanted = list(spec.columns) if columns is None else [c for c in spec.columns if c in set(columns)]
    raw = {"source_file"} | set(wanted)
    carried = list(dict.fromkeys([*spec.key, ts, *spec.survivor_order, *[c for c in bronze.columns if c in raw]]))
    rows, order = bronze.select(*carried), (ts, *spec.survivor_order)
    if columns is not None:
        latest = deduplicate(rows, spec.key, order, descending=True)
    else:
        single, repeated = split_repeated(rows, spec.key)
        latest = single.unionByName(deduplicate(repeated, spec.key, order, descending=True))
    return type_report(latest, spec).select(*wanted)


def fill_cancelled_amount(bronze: DataFrame, spec: CleaningSpec = SALES_SPEC) -> DataFrame:
    """Silver rules, except that a missing amount becomes 0.0 only on cancelled lines."""
    defaults = {k: v for k, v in spec.defaults.items() if k != "amount"}
    no_amount_fill = CleaningSpec(
        date_columns=spec.date_columns,
        int_columns=spec.int_columns,
        double_columns=spec.double_columns,
        code_columns=spec.code_columns,
        defaults=defaults,
        drop=spec.drop,
        key=spec.key,
        survivor_order=spec.survivor_order,
        partition_by=spec.partition_by,
        columns=spec.columns,
    )
    rows = silver_rows(bronze, no_amount_fill, columns=[*spec.key, "status", "amount"])
    return rows.withColumn(
        "amount",
        F.when(is_cancelled("status"), F.coalesce("amount", F.lit(0.0))).otherwise(F.col("amount")),
    )


def fill_missing_address(df: DataFrame, columns=tuple(ADDRESS_COLUMNS), label: str = "UNKNOWN") -> DataFrame:
    """Label missing address fields; empty strings are values and stay."""
    return df.withColumns({c: F.coalesce(F.col(c), F.lit(label)) for c in columns})


def drop_missing_address(df: DataFrame, columns=tuple(ADDRESS_COLUMNS)) -> DataFrame:
    """Drop rows with any missing address field."""
    return df.dropna(how="any", subset=list(columns))


def derive_order_fields(df: DataFrame) -> DataFrame:
    """Month, year, cancellation, promotion and status fields, and a boolean B2B flag."""
    return df.withColumns(
        {
            "order_year": F.year("date"),
            "order_month": F.month("date"),
            "normalized_status": normalized_status("status"),
            "is_cancelled": is_cancelled("status"),
            "has_promotion": has_promotion("promotion_ids"),
            "b2b_flag": b2b_flag("b2b"),
        }
    )


# Typed-value checks of bronze text, in the order reasons are reported.
def _failures() -> list[tuple[str, Column]]:
    def bad(c: str, parsed: Column) -> Column:
        return F.col(c).isNotNull() & parsed.isNull()

    return [
        ("date", bad("date", parse_report_date("date"))),
        ("qty", bad("qty", parse_number("qty"))),
        ("amount", bad("amount", parse_number("amount"))),
        ("ship_postal_code", bad("ship_postal_code", parse_number("ship_postal_code"))),
    ]


def _any_failure() -> Column:
    failed = None
    for _, cond in _failures():
        failed = cond if failed is None else failed | cond
    return failed


def _reasons() -> Column:
    """Failing column names in check order; NULL names are skipped by ``concat_ws``,
    so no lambda (and no code-generation fallback) is needed."""
    return F.split(F.concat_ws(",", *[F.when(cond, F.lit(name)) for name, cond in _failures()]), ",")


def judge_rows(bronze: DataFrame, spec: CleaningSpec = SALES_SPEC) -> DataFrame:
    """One row for each bronze row, checked once: its ``side``, and under that name its values.
    ``accepted`` rows are typed as silver but not deduplicated; ``rejected`` rows keep
    their text and carry ``reasons``."""
    as_it_came = F.struct(*[F.col(c) for c in bronze.columns], _reasons().alias("reasons"))
    typed = type_report(bronze.withColumn("_rejected", F.when(_any_failure(), as_it_came)), spec)
    fits = F.col("_rejected").isNull()
    return typed.select(
        F.when(fits, F.lit("accepted")).otherwise(F.lit("rejected")).alias("side"),
        F.when(fits, F.struct(*[c for c in typed.columns if c != "_rejected"])).alias("accepted"),
        F.col("_rejected").alias("rejected"),
    )


def split_malformed(bronze: DataFrame, spec: CleaningSpec = SALES_SPEC) -> tuple[DataFrame, DataFrame]:
    """Bronze as (accepted, rejected). Every row goes to exactly one side."""
    judged = judge_rows(bronze, spec)
    accepted, rejected = (judged.where(F.col("side") == side).select(f"{side}.*") for side in ("accepted", "rejected"))
    return accepted, rejected
