"""Cleaning jobs: trim text, decide column classes, convert, normalise sectors.

Each column's class is decided once per table from its title keywords and the
data (a parse-ratio guard for dates and money, a first-20-values sample for
numbers).  The decisions are a handful of numbers per column; they are the
only thing collected to the driver, and one ``select`` then converts every
column in a single pass.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tallyboard.functions.dates import parse_date
from tallyboard.functions.keywords import DATE_KEYWORDS, MONEY_KEYWORDS, SECTOR_KEYWORDS, title_matches
from tallyboard.functions.money import parse_money
from tallyboard.functions.numbers import looks_numeric, parse_number
from tallyboard.functions.sectors import normalize_sector
from tallyboard.functions.text import col_ref, strip_cell, strip_ws
from tallyboard.sources.exports import EXPORT_KEYS

# Columns that keep their text and are never classified.
NAME_COLUMNS = ["item_name", "group_title"]
# Source order of export rows.
SOURCE_ORDER = ["exported_at", "board_id", "row_no", "item_id"]

CONVERTED_CLASSES = ("date", "money", "number")


def string_columns(df: DataFrame, exclude: list[str] | None = None) -> list[str]:
    skip = set(exclude or [])
    return [f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType) and f.name not in skip]


def trim_text(df: DataFrame) -> DataFrame:
    """Strip Unicode whitespace from both ends of every string column."""
    strings = set(string_columns(df))
    return df.select(*[
        strip_ws(col_ref(c)).alias(c) if c in strings else col_ref(c) for c in df.columns
    ])


def candidate_columns(df: DataFrame) -> list[str]:
    return string_columns(df, exclude=EXPORT_KEYS + NAME_COLUMNS)


def infer_numeric(
    trimmed: DataFrame, columns: list[str] | None = None, sample: int = 20, threshold: float = 0.6,
    order: list[str] | None = None, head: DataFrame | None = None,
) -> DataFrame:
    """Per column: of its first ``sample`` non-null values in source order, how
    many are plain numbers once commas are removed; numeric if more than
    ``threshold`` of them.  ``""`` counts as a value; all-null columns are not numeric.

    Each column is read by itself for its first values, of which every task keeps
    only ``sample``; the table is never sorted.  ``head``, the table's first rows in
    that order, spares this for every column that has enough values there.
    """
    cols = candidate_columns(trimmed) if columns is None else columns
    order = order or SOURCE_ORDER
    spark = trimmed.sparkSession
    names = spark.createDataFrame([(c,) for c in cols], "column string")
    if not cols:
        return names.select(
            "column", F.lit(0).alias("n_sampled"), F.lit(0).alias("n_numeric"), F.lit(False).alias("is_numeric")
        )
    in_head = head.agg(*[F.count(col_ref(c)) for c in cols]).first() if head is not None else [0] * len(cols)
    firsts = [
        (head if n >= sample else trimmed).select(*order, col_ref(c).alias("value")).filter(F.col("value").isNotNull())
        .orderBy(*order).limit(sample).select(F.lit(c).alias("column"), "value")
        for c, n in zip(cols, in_head, strict=True)
    ]
    sampled = (
        reduce(DataFrame.union, firsts)
        .groupBy("column")
        .agg(F.count("*").cast("int").alias("n_sampled"),
             F.count_if(looks_numeric("value")).cast("int").alias("n_numeric"))
    )
    return (
        F.broadcast(names).join(sampled, "column", "left")
        .select(
            "column",
            F.coalesce("n_sampled", F.lit(0)).alias("n_sampled"),
            F.coalesce("n_numeric", F.lit(0)).alias("n_numeric"),
        )
        .withColumn("is_numeric", (F.col("n_sampled") > 0) & (F.col("n_numeric") > F.col("n_sampled") * F.lit(threshold)))
    )


@dataclass(frozen=True)
class ColumnClass:
    column: str
    cls: str
    n_values: int
    n_parsed: int | None


def column_stats(trimmed: DataFrame, cols: list[str], numeric: set[str]) -> dict[str, dict[str, int]]:
    """One aggregate over all columns: non-empty values and how many parse as
    date, money and (in ``numeric`` columns) number.  Returns a dict per column
    (collected: one row)."""
    if not cols:
        return {}
    aggs = []
    for i, c in enumerate(cols):
        v = col_ref(c)
        filled = v.isNotNull() & (v != "")
        # Date and money parses are only tested where the title asks for them.
        date_hits = filled & parse_date(v).isNotNull() if title_matches(c, DATE_KEYWORDS) else F.lit(False)
        money_hits = filled & parse_money(v).isNotNull() if title_matches(c, MONEY_KEYWORDS) else F.lit(False)
        aggs += [
            F.count_if(filled).alias(f"v{i}"),
            F.count_if(date_hits).alias(f"d{i}"),
            F.count_if(money_hits).alias(f"m{i}"),
            F.count_if(filled & looks_numeric(v) if c in numeric else F.lit(False)).alias(f"n{i}"),
        ]
    row = trimmed.agg(*aggs).collect()[0]
    return {
        c: {"values": row[f"v{i}"], "date": row[f"d{i}"], "money": row[f"m{i}"], "number": row[f"n{i}"]}
        for i, c in enumerate(cols)
    }


def decide_classes(
    trimmed: DataFrame, min_parse_ratio: float = 0.5, sample: int = 20, threshold: float = 0.6,
) -> list[ColumnClass]:
    """Cleaning class per candidate column, in table order.

    First success wins: date (title keyword and at least ``min_parse_ratio`` of
    non-empty values parse), money (same test), number (the first-values
    sample), sector (title keyword), else text.  A column with no non-empty
    values takes its first matching keyword group.  ``min_parse_ratio=0`` gives
    keyword-only classes.
    """
    cols = candidate_columns(trimmed)
    numeric = {r["column"] for r in infer_numeric(trimmed, cols, sample, threshold).collect() if r["is_numeric"]}
    stats = column_stats(trimmed, cols, numeric)
    out = []
    for c in cols:
        s = stats[c]
        n = s["values"]
        kw_date, kw_money, kw_sector = (title_matches(c, k) for k in (DATE_KEYWORDS, MONEY_KEYWORDS, SECTOR_KEYWORDS))
        if n == 0:
            cls = "date" if kw_date else "money" if kw_money else "sector" if kw_sector else "text"
        elif kw_date and s["date"] >= min_parse_ratio * n:
            cls = "date"
        elif kw_money and s["money"] >= min_parse_ratio * n:
            cls = "money"
        elif c in numeric:
            cls = "number"
        elif kw_sector:
            cls = "sector"
        else:
            cls = "text"
        parsed = s[cls] if cls in CONVERTED_CLASSES else None
        out.append(ColumnClass(c, cls, n, parsed))
    return out


def classify_columns(trimmed: DataFrame, source: str, **options) -> DataFrame:
    """One row per candidate column: class, non-empty values, values parsed."""
    rows = [(source, k.column, k.cls, k.n_values, k.n_parsed) for k in decide_classes(trimmed, **options)]
    return trimmed.sparkSession.createDataFrame(
        rows, "source string, column string, class string, n_values bigint, n_parsed bigint"
    )


def convert(value, cls: str):
    """The conversion expression of one class, applied to trimmed text."""
    if cls == "date":
        return parse_date(value)
    if cls == "money":
        return parse_money(value)
    if cls == "number":
        return parse_number(value)
    if cls == "sector":
        return normalize_sector(value)
    return value


def clean_table(raw: DataFrame, classes: list[ColumnClass] | None = None, **options) -> DataFrame:
    """Trim every text cell, then convert each column by its class.

    Raw empty cells become null, whitespace-only text becomes "".  Unparsable
    dates, amounts and numbers become null.  Cleaning keeps the row count and
    cleaning a cleaned table changes nothing.
    """
    trimmed = trim_text(raw)
    decided = classes if classes is not None else decide_classes(trimmed, **options)
    cells, _, cleaned = _converted(raw, decided)
    return cells.select(*cleaned)


def _conversion(cls: str) -> Callable[[Column], Column]:
    return lambda text: convert(text, cls)


def _converted(raw: DataFrame, classes: list[ColumnClass]) -> tuple[DataFrame, dict[str, Column], list[Column]]:
    """A table of converted cells, and what to select from it: the trimmed text of each text column, and the cleaned columns.

    All cells of a class go through one expression, as an array.  An expression for
    each column would make generated code that the JVM finds too long to compile.
    """
    strings, decided = string_columns(raw), {k.column: k.cls for k in classes}
    if not strings:
        return raw, {}, [col_ref(c) for c in raw.columns]
    texts = F.transform(F.array(*map(col_ref, strings)), lambda v: F.when(v != "", strip_cell(v)))
    kept = [col_ref(c) for c in raw.columns if c not in strings]
    text = {c: F.get("_texts", F.lit(i)) for i, c in enumerate(strings)}
    cleaned, arrays = dict(text), []
    for cls in (*CONVERTED_CLASSES, "sector"):
        own = [c for c in strings if decided.get(c) == cls]
        if own:
            arrays.append(F.transform(F.array(*[text[c] for c in own]), _conversion(cls)).alias(f"_{cls}"))
            cleaned |= {c: F.get(f"_{cls}", F.lit(i)) for i, c in enumerate(own)}
    cells = raw.select(*kept, texts.alias("_texts")).select(*kept, "_texts", *arrays)
    return cells, text, [cleaned[c].alias(c) if c in cleaned else col_ref(c) for c in raw.columns]


def clean_with_failures(raw: DataFrame, classes: list[ColumnClass]) -> DataFrame:
    """The cleaned table and ``_failures``, the cells of each row whose non-empty text did not convert.

    Every cell is converted once for both.  ``_failures`` is null for most rows
    and holds null for the cells that did convert.
    """
    conv = [k for k in classes if k.cls in CONVERTED_CLASSES]
    if not conv:
        return clean_table(raw, classes).withColumn("_failures", F.lit(None).cast("array<struct<column:string,class:string,raw:string>>"))
    cells, text, cleaned = _converted(raw, classes)
    value = dict(zip(raw.columns, cleaned, strict=True))
    failed = [(text[k.column] != "") & value[k.column].isNull() for k in conv]
    listed = [
        F.when(bad, F.struct(F.lit(k.column).alias("column"), F.lit(k.cls).alias("class"), text[k.column].alias("raw")))
        for k, bad in zip(conv, failed, strict=True)
    ]
    return cells.select(*cleaned, F.when(reduce(Column.__or__, failed), F.array(*listed)).alias("_failures"))


def likely_classes(trimmed: DataFrame, head: DataFrame, min_parse_ratio: float = 0.5) -> tuple[list[ColumnClass], set[str]]:
    """The class of each candidate column without parsing all of it, and the columns for which ``counted`` must confirm it.

    ``head`` holds the first rows in source order.  Where they suggest the class
    that the title asks for first, the cleaned column itself will tell; any other
    column with a date or money title is decided here from all its values.
    """
    cols = candidate_columns(trimmed)
    wanted = {c: "date" if title_matches(c, DATE_KEYWORDS) else "money" for c in cols if title_matches(c, DATE_KEYWORDS + MONEY_KEYWORDS)}
    seen = column_stats(head, list(wanted), set())
    doubtful = [c for c, cls in wanted.items() if seen[c][cls] < min_parse_ratio * seen[c]["values"]]
    found = {c: cls for c, cls in wanted.items() if c not in doubtful}
    keys = [c for c in trimmed.columns if c in EXPORT_KEYS]
    if doubtful:
        found |= {k.column: k.cls for k in decide_classes(trimmed.select(*keys, *map(col_ref, doubtful)), min_parse_ratio)}
    rest = [c for c in cols if c not in wanted]
    numeric = {r["column"] for r in infer_numeric(trimmed, rest, head=head).collect() if r["is_numeric"]}
    for c in rest:
        found[c] = "number" if c in numeric else "sector" if title_matches(c, SECTOR_KEYWORDS) else "text"
    return [ColumnClass(c, found[c], 0, None) for c in cols], set(wanted) - set(doubtful)


def counted(cleaned: DataFrame, classes: list[ColumnClass]) -> list[ColumnClass]:
    """The classes with their numbers of non-empty and parsed values, from a table by ``clean_with_failures``."""
    if not classes:
        return []
    conv = [k.column for k in classes if k.cls in CONVERTED_CLASSES]
    aggs = []
    for k in classes:
        v = col_ref(k.column)
        aggs += [F.count(v), F.count(F.get("_failures", F.lit(conv.index(k.column))))] if k.column in conv else [F.count_if(v != ""), F.lit(0)]
    row = cleaned.agg(*[a.alias(f"n{i}") for i, a in enumerate(aggs)]).first()
    return [ColumnClass(k.column, k.cls, row[2 * i] + row[2 * i + 1], row[2 * i] if k.column in conv else None) for i, k in enumerate(classes)]


def failures_of(cleaned: DataFrame, key: str = "item_id") -> DataFrame:
    """One row per failed cell of a table by ``clean_with_failures``: (key, column, class, raw value)."""
    cells = cleaned.filter("_failures is not null").select(key, F.explode("_failures").alias("c"))
    return cells.filter("c is not null").select(key, "c.column", "c.class", "c.raw")


def parse_failures(raw: DataFrame, classes: list[ColumnClass], key: str = "item_id") -> DataFrame:
    """Rows whose non-empty text did not convert: (key, column, class, raw value)."""
    return failures_of(clean_with_failures(raw, classes), key)


def unparsed_values_report(classes: list[ColumnClass], failures: DataFrame, source: str) -> DataFrame:
    """Per converted column: non-empty values, how many failed, and the share."""
    spark = failures.sparkSession
    conv = [(source, k.column, k.cls, k.n_values) for k in classes if k.cls in CONVERTED_CLASSES]
    base = spark.createDataFrame(conv, "source string, column string, class string, n_values bigint")
    failed = failures.groupBy("column").agg(F.count("*").alias("n_failed"))
    return (
        F.broadcast(base).join(failed, "column", "left")
        .select(
            "source", "column", "class", "n_values",
            F.coalesce("n_failed", F.lit(0)).cast("bigint").alias("n_failed"),
        )
        .withColumn("failed_pct", F.when(F.col("n_values") > 0, F.col("n_failed") * 100.0 / F.col("n_values")))
    )
