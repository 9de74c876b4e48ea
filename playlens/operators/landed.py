"""Validation of landed NDJSON lines, schema discovery and schema evolution.

Each line is parsed once into Spark's VARIANT type; each known key's JSON type is
read with ``schema_of_variant``, so a popularity sent as ``"72"`` or a
fractional follower count is told apart from a proper integer without any
Python per row. One expression checks the keys of a line one after another: written out
for every key, the code that Spark generates is too long for Java to compile, and runs many times slower.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from playlens.functions.columns import parse_json
from playlens.schemas import FEED_TAGS, LANDED_FIELDS, RAW_COLUMNS

KEY_DATE_PATTERN = r"raw/(\d{4})/(\d{2})/(\d{2})/"
_INT_TYPES = ("TINYINT", "SMALLINT", "INT", "BIGINT")


def parsed_lines(lines: DataFrame) -> DataFrame:
    """Add ``_v``, the parsed line: NULL unless it is a JSON object.

    Spark repeats a plain expression wherever a later filter or column uses it. It does
    not repeat an exploded one, so a line is parsed once however many keys are read.
    """
    value = F.when(F.col("line").rlike(r"^\s*\{"), parse_json("line"))
    return lines.select("*", F.explode(F.array(value)).alias("_v"))


def _wrong_type(declared: Column, value: Column, found: Column) -> Column:
    """True for a value of another type than declared; JSON null and keys that are not declared pass."""
    whole = F.try_variant_get(value, "$", "double")
    integral = found.isin(*_INT_TYPES) | (
        (found.startswith("DECIMAL") | found.isin("DOUBLE", "FLOAT"))
        & (whole == F.floor(whole)) & F.try_variant_get(value, "$", "bigint").isNotNull())
    fits = (F.when(declared == "string", found == "STRING").when(declared == "bigint", integral)
            .when(declared == "boolean", found == "BOOLEAN").when(declared == "array<string>", found.isin("ARRAY<STRING>", "ARRAY<VOID>")))
    return F.coalesce((found != "VOID") & ~fits, F.lit(False))


def _has_wrong_type() -> Column:
    """Whether any declared key of the parsed line has a value of the wrong type."""
    declared = F.create_map(*[F.lit(text) for name, dtype in LANDED_FIELDS for text in (name, dtype.simpleString())])
    values = F.map_entries(F.expr("try_variant_get(_v, '$', 'map<string,variant>')"))
    typed = F.transform(values, lambda entry: F.struct(
        F.try_element_at(declared, entry["key"]).alias("declared"), entry["value"].alias("value"),
        F.schema_of_variant(entry["value"]).alias("found")))
    return F.exists(typed, lambda key: _wrong_type(key["declared"], key["value"], key["found"]))


def run_date_from_key(key="object_key") -> Column:
    """The fetch day in a landing key ``raw/YYYY/MM/DD/...``."""
    k = F.col(key) if isinstance(key, str) else key
    return F.try_to_date(F.concat_ws("-", *[F.regexp_extract(k, KEY_DATE_PATTERN, i) for i in (1, 2, 3)]),
                         "yyyy-MM-dd")


def classify_lines(lines: DataFrame) -> DataFrame:
    """Add ``_v`` (the parsed line) and ``reason`` (NULL for a loadable line).

    Reasons, first match wins: 'empty' (blank line), 'malformed' (not a JSON
    object), 'bad_type' (a known key with a value of the wrong type),
    'bad_source' (source missing or not a feed tag). Lines that have a reason column were classified
    before and are returned as they are, so that they can be kept for several uses.
    """
    if "reason" in lines.columns:
        return lines
    line = F.col("line")
    source = F.expr("try_variant_get(_v, '$.source', 'string')")
    reason = (F.when(F.coalesce(line, F.lit("")).rlike(r"^\s*$"), F.lit("empty"))
              .when(F.col("_v").isNull(), F.lit("malformed"))
              .when(_has_wrong_type(), F.lit("bad_type"))
              .when(source.isNull() | ~source.isin(*FEED_TAGS), F.lit("bad_source")))
    # Exploded for the same reason as the parsed line.
    return parsed_lines(lines).select("*", F.explode(F.array(reason)).alias("reason"))


def load_lines(lines: DataFrame) -> DataFrame:
    """Valid lines as raw records with their file and line number.

    ``run_date`` comes from the landing key's folders; unknown keys (such as
    ``is_local``) are ignored and missing keys give NULL.
    """
    ok = classify_lines(lines).where(F.col("reason").isNull())
    record = F.try_variant_get("_v", "$", T.StructType([T.StructField(*field) for field in LANDED_FIELDS]).simpleString())
    ok = ok.select(F.explode(F.array(record)).alias("_r"), run_date_from_key("object_key").alias("run_date"), "object_key", "line_no")
    return ok.select(*[c if c == "run_date" else f"_r.{c}" for c in RAW_COLUMNS], "object_key", "line_no")


def quarantine_lines(lines: DataFrame) -> DataFrame:
    """Every line that cannot be loaded, with the reason."""
    bad = classify_lines(lines).where(F.col("reason").isNotNull())
    return bad.select("object_key", "line_no", "line", "reason")


def loadable_lines(lines: DataFrame) -> DataFrame:
    """The lines that ``load_lines`` accepts, as they are."""
    return classify_lines(lines).where(F.col("reason").isNull()).select(*lines.columns)


def _json_type(t: Column) -> Column:
    """Catalog notation of one JSON value's type; NULL for JSON null."""
    return (F.when(t.isin(*_INT_TYPES), F.lit("bigint"))
            .when(t.startswith("DECIMAL") | t.isin("DOUBLE", "FLOAT"), F.lit("double"))
            .when(t == "BOOLEAN", F.lit("boolean"))
            .when(t == "STRING", F.lit("string"))
            .when(t.startswith("ARRAY"), F.lit("array<string>"))
            .when(t == "VOID", F.lit(None))
            .otherwise(F.lit("string")))


def discover_schema(lines: DataFrame) -> DataFrame:
    """Union schema of landed lines: each top-level key, its widest type and how often it appears.

    Widest type: integers and fractional numbers widen to double; strings
    mixed with any other kind give string; a key that is always null is string.
    """
    kv = parsed_lines(lines).where("_v IS NOT NULL").select(F.explode(F.expr("try_variant_get(_v, '$', 'map<string,variant>')")).alias("key", "value"))
    typed = kv.select(F.col("key").alias("column_name"),
                      _json_type(F.expr("schema_of_variant(value)")).alias("_t"))
    agg = typed.groupBy("column_name").agg(
        F.count(F.lit(1)).alias("lines_present"),
        F.count_if(F.col("_t").isNull()).alias("null_count"),
        F.collect_set("_t").alias("_types"))
    types = F.col("_types")
    n_kinds = F.array_size(types)
    numeric_pair = F.array_contains(types, "bigint") & F.array_contains(types, "double")
    widest = (F.when(n_kinds == 0, F.lit("string"))
              .when(n_kinds == 1, F.element_at(types, 1))
              .when((n_kinds == 2) & numeric_pair, F.lit("double"))
              .otherwise(F.lit("string")))
    return agg.select("column_name", widest.alias("data_type"), "lines_present", "null_count")


def schema_changes(catalog: DataFrame) -> DataFrame:
    """Columns added, retyped or deprecated between crawl k-1 and crawl k.

    ``catalog`` has ``crawl_id, column_name, data_type`` (and ``partition_key``,
    whose true rows are ignored). Unchanged columns give no row.
    """
    cols = catalog.where(~F.coalesce(F.col("partition_key"), F.lit(False))).select(
        "crawl_id", "column_name", "data_type").dropDuplicates(["crawl_id", "column_name"])
    crawls = cols.select("crawl_id").distinct()
    prev = cols.select((F.col("crawl_id") + 1).alias("crawl_id"), "column_name",
                       F.col("data_type").alias("old_type"))
    cur = cols.select("crawl_id", "column_name", F.col("data_type").alias("new_type"))
    both = cur.join(prev, on=["crawl_id", "column_name"], how="full").join(crawls, on="crawl_id", how="left_semi")
    first = cols.agg(F.min("crawl_id")).scalar()
    both = both.where(F.col("crawl_id") > first)
    change = (F.when(F.col("old_type").isNull(), F.lit("added"))
              .when(F.col("new_type").isNull(), F.lit("deprecated"))
              .when(F.col("old_type") != F.col("new_type"), F.lit("retyped")))
    return both.select(F.col("crawl_id").cast("int").alias("crawl_id"), "column_name",
                       change.alias("change"), "old_type", "new_type").where(F.col("change").isNotNull())


_WIDENING = {("bigint", "double"): "double", ("double", "bigint"): "double",
             ("int", "bigint"): "bigint", ("bigint", "int"): "bigint",
             ("int", "double"): "double", ("double", "int"): "double"}


def widest_type(a: str | None, b: str | None) -> str:
    """The type both values fit in: numeric widening, else string."""
    if a is None:
        return b or "string"
    if b is None or a == b:
        return a
    return _WIDENING.get((a, b), "string")


def evolve_columns(old: list[tuple[str, str]], new: list[tuple[str, str | None]]) -> list[tuple[str, str]]:
    """Evolved column list: old order first, new columns appended, types widened,
    vanished columns kept. A new type of None (only nulls seen) changes nothing."""
    merged = dict(old)
    order = [n for n, _ in old]
    for name, t in new:
        if name in merged:
            merged[name] = widest_type(merged[name], t)
        else:
            merged[name] = t or "string"
            order.append(name)
    return [(n, merged[n]) for n in order]


def _quoted(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def union_evolved(records: DataFrame, lines: DataFrame, discovered: list[tuple[str, str]]) -> DataFrame:
    """Old records and newly landed lines under the evolved schema.

    New keys are kept as columns (NULL on old rows), drifted types are
    widened (for example an integer column that now carries fractions becomes
    double), and columns that vanished from the new lines stay (NULL on new
    rows). Lines that are not JSON objects are left out; values that do not
    fit the evolved type read as NULL.
    """
    old = [(f.name, f.dataType.simpleString()) for f in records.schema.fields if f.name != "run_date"]
    evolved = evolve_columns(old, discovered)
    by_key = F.expr("try_variant_get(_v, '$', 'map<string,variant>')")
    new_rows = parsed_lines(lines).where("_v IS NOT NULL").select("object_key", F.explode(F.array(by_key)).alias("_keys"))
    new_rows = new_rows.select(
        *[F.try_variant_get(F.try_element_at("_keys", F.lit(n)), "$", t).alias(n) for n, t in evolved],
        run_date_from_key("object_key").alias("run_date"))
    old_rows = records.select(
        *[(records[_quoted(n)].cast(t) if n in records.columns else F.lit(None).cast(t)).alias(n) for n, t in evolved],
        "run_date")
    return old_rows.unionByName(new_rows)
