"""CSV uploads of any schema: listing, incremental selection, parsing,
header naming, type inference, cleaning and per-file quality metrics.

Uploads are rows of ``(source_key, etag, source_size, source_last_modified,
content)``. Parsing happens in the JVM with regular expressions over each
file's text, so files of every header shape are handled by one plan, keyed by
file; no per-header re-read and no Python in the hot path. After parsing, the
data is relational (one row per record, or per cell) and every per-file step
is a grouped aggregation with map-side combining, so one huge file is spread
over many tasks.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.names import UPLOAD_NAMES, safe_names
from ..functions.numbers import DECIMAL_PATTERN, INTEGER_PATTERN
from ..functions.text import strip
from ..context import reliable_checkpoint
from .sequence import dense_number_within, global_row_number, total_before

UPLOAD_PREFIX = "csv_upload/"

# Cell texts that mean "no value" once stripped (also the empty text).
NA_TOKENS = ("", "NA", "N/A", "n/a", "NULL", "null", "NaN", "nan", "-NaN", "-nan", "None", "<NA>", "#N/A", "#NA")

# One field. Only a quote at its very start opens a quoted part, which may hold
# separators and line ends and lasts to the next single quote or the end of the
# file; what follows it up to the separator belongs to the field. Any other
# quote is text (19" rack). ``{s}`` is the escaped separator.
_FIELD = r'(?:"[^"]*+(?:""[^"]*+)*+(?:"[^{s}\r\n]*+)?+|[^"{s}\r\n][^{s}\r\n]*+)?+'
# One record: fields up to a line end. Empty lines give no match.
_RECORD = r"(?=[^\r\n])" + _FIELD + "(?:{s}" + _FIELD + ")*+"
# The quoted part of a field and what follows it.
_QUOTED = r'(?s)\A"([^"]*+(?:""[^"]*+)*+)(?:"(.*+))?+\z'


# ------------------------------------------------------------------ listing


def list_uploads(objects: DataFrame, prefix: str = UPLOAD_PREFIX, allow_anywhere: bool = True) -> DataFrame:
    """Objects whose key ends in '.csv' in any case; ``in_prefix`` marks keys
    under ``prefix``. With ``allow_anywhere`` false only those are listed."""
    key = F.col("source_key")
    in_prefix = key.startswith(prefix)
    listed = objects.where(F.lower(key).endswith(".csv"))
    if not allow_anywhere:
        listed = listed.where(in_prefix)
    return listed.select("source_key", "etag", "source_size", "source_last_modified", in_prefix.alias("in_prefix"))


def objects_from_files(files: DataFrame, root: str, encoding: str = "UTF-8", fingerprint: str = "md5") -> DataFrame:
    """Upload rows from a ``binaryFile`` scan of an upload folder: key
    relative to ``root``, etag, size, modified time and the text decoded
    with ``encoding`` (a charset Spark's ``decode`` knows, such as UTF-8,
    ISO-8859-1 or UTF-16).

    ``fingerprint`` picks the etag: ``"md5"`` of the bytes (exact, reads
    every byte twice) or ``"size_mtime"``, the MD5 of size and modification
    time in milliseconds (cheap, but a rewrite with the same size within the
    same millisecond looks unchanged)."""
    if fingerprint == "md5":
        etag = F.md5(F.col("content"))
    elif fingerprint == "size_mtime":
        millis = F.unix_millis(F.col("modificationTime"))
        etag = F.md5(F.concat_ws(":", F.col("length").cast("string"), millis.cast("string")))
    else:
        raise ValueError(f"unknown fingerprint {fingerprint!r}; use 'md5' or 'size_mtime'")
    base = root.rstrip("/") + "/"
    rel = F.regexp_replace(F.col("path"), "^.*?" + _escape_regex(base.split("://")[-1]), "")
    return files.select(
        rel.alias("source_key"),
        etag.alias("etag"),
        F.col("length").alias("source_size"),
        F.col("modificationTime").alias("source_last_modified"),
        F.decode(F.col("content"), encoding).alias("content"),
    )


def _escape_regex(text: str) -> str:
    return "".join("\\" + ch if ch in r"\.^$|?*+()[]{}" else ch for ch in text)


def successful_versions(events: DataFrame) -> DataFrame:
    """``(source_key, etag)`` pairs with a success event; blank keys or etags
    never count."""
    key, etag = F.col("source_key"), F.col("etag")
    ok = (F.col("status") == "success") & key.isNotNull() & etag.isNotNull() & (F.trim(key) != "") & (F.trim(etag) != "")
    return events.where(ok).select("source_key", "etag").distinct()


def pending_uploads(listing: DataFrame, events: DataFrame) -> DataFrame:
    """Listed uploads with no success event for their exact key and etag:
    failures come back, a changed file (new etag) is new, the same bytes
    under a new key are new."""
    return listing.join(successful_versions(events), ["source_key", "etag"], "left_anti")


def prioritize(pending: DataFrame) -> DataFrame:
    """Rank pending uploads: under the prefix first, then oldest, then by key
    (byte order); ``priority`` is 1..n over all of them."""
    order = [F.col("in_prefix").desc(), F.col("source_last_modified").asc(), F.col("source_key").asc()]
    return global_row_number(pending, order, "priority")


def batch_uploads(prioritized: DataFrame, batches: int) -> DataFrame:
    """Cut prioritized uploads into ``batch`` 1..n at equal shares of all bytes.
    No batch exceeds its share by more than its last file; one that a large file
    spans stays empty. Without any bytes all files are in the first batch."""
    total = prioritized.agg(F.sum("source_size")).first()[0] or 0
    placed = total_before(prioritized, "priority", "source_size", "_before")
    share = F.expr(f"CAST(_before AS DECIMAL(38,0)) * {int(batches)} DIV {int(total) or 1}")
    return placed.withColumn("batch", (F.least(share, F.lit(batches - 1)) + 1).cast("int")).drop("_before")


# ------------------------------------------------------------------ parsing


def _unquote(field: Column) -> Column:
    inner = F.replace(F.regexp_extract(field, _QUOTED, 1), F.lit('""'), F.lit('"'))
    return F.when(field.startswith('"'), F.concat(inner, F.regexp_extract(field, _QUOTED, 2))).otherwise(field)


def _pattern(template: str, sep: str) -> str:
    if len(sep) != 1 or sep in '"\r\n':
        raise ValueError(f"separator must be one character other than a quote or line end: {sep!r}")
    return template.replace("{s}", re.escape(sep))


def record_fields(record: Column, sep: str = ",", bare_nulls: bool = False) -> Column:
    """A record's fields; each is preceded by a separator once one is put
    before the record. With ``bare_nulls`` an empty field is null unless it is
    quoted."""
    pattern = _pattern("{s}(" + _FIELD + ")", sep)
    value = (lambda f: F.when(f != "", _unquote(f))) if bare_nulls else _unquote
    return F.transform(F.regexp_extract_all(F.concat(F.lit(sep), record), F.lit(pattern), 1), value)


# Columns that identify and describe one uploaded file version.
FILE_COLUMNS = ("source_key", "etag", "source_size", "source_last_modified")

# Per-file tables are joined to records by broadcast up to this many files and
# columns together; beyond it the join shuffles and adaptive execution splits a file
# that holds an outsized share of the records.
BROADCAST_LIMIT = 100_000


@dataclass(frozen=True)
class ParsedUploads:
    """Parsed uploads: ``files`` has one row per file version (its header,
    data record count and width check), ``lines`` one row per CSV record."""

    files: DataFrame
    lines: DataFrame
    file_count: int
    column_count: int

    @property
    def small(self) -> bool:
        """Whether tables with a row per file and column are small enough to
        broadcast."""
        return self.column_count <= BROADCAST_LIMIT


def split_text(objects: DataFrame, sep: str = ",") -> DataFrame:
    """One row per CSV record text of every file, in file order.

    ``line`` 0 is the header line and 1..n the data records; ``record`` is
    the record's raw text. A file without any record (empty or blank lines
    only) keeps one row with null ``line`` and ``record``, so it is still
    seen. Finding record boundaries needs the quote state from the start of
    the file, so this step is one task per file; everything after it works
    on records.
    """
    text = F.regexp_replace(F.col("content"), "^\ufeff", "")
    exploded = objects.select(
        *FILE_COLUMNS, F.posexplode_outer(F.regexp_extract_all(text, F.lit(_pattern(_RECORD, sep)), 0)).alias("_pos", "record")
    )
    return exploded.select(*FILE_COLUMNS, F.col("_pos").cast("bigint").alias("line"), "record")


def parse_fields(records: DataFrame, sep: str = ",") -> DataFrame:
    """Record texts (from :func:`split_text`) split into ``fields`` at
    ``sep`` (one character), quotes removed and doubled quotes undone."""
    return records.select(*FILE_COLUMNS, "line", record_fields(F.col("record"), sep).alias("fields"))


def split_records(objects: DataFrame, sep: str = ",") -> DataFrame:
    """One row per CSV record of every file with its ``fields``: the two
    steps above in one pass."""
    return parse_fields(split_text(objects, sep), sep)


def summarize_files(lines: DataFrame) -> DataFrame:
    """One row per file: ``header`` (null when the file has no header line),
    ``data_records`` and ``too_wide`` (a record has more fields than the
    header). A partial aggregation, so a file with many records is combined
    map-side."""
    data = F.col("line") > 0
    agg = lines.groupBy(*FILE_COLUMNS).agg(
        F.first(F.when(F.col("line") == 0, F.col("fields")), ignorenulls=True).alias("header"),
        F.count_if(data).alias("data_records"),
        F.max(F.when(data, F.size("fields"))).alias("_widest"),
    )
    too_wide = F.coalesce(F.col("_widest") > F.size("header"), F.lit(False))
    return agg.select(*FILE_COLUMNS, "header", "data_records", too_wide.alias("too_wide"))


def materialize(df: DataFrame) -> DataFrame:
    """Write a frame once to the session's reliable checkpoint folder.

    Parsed records feed several branches (headers, typing, cleaning, checks);
    without this every branch would re-run the regular-expression split. The
    checkpoint also cuts lineage, so a lost executor does not re-read the
    uploads.
    """
    return reliable_checkpoint(df)


def spread(objects: DataFrame) -> DataFrame:
    """Hash-distribute files over at least the cluster's default parallelism
    when the input arrives in fewer partitions (one small listing file would
    otherwise be parsed by one task)."""
    target = objects.sparkSession.sparkContext.defaultParallelism
    if objects.rdd.getNumPartitions() >= target:
        return objects
    return objects.repartition(target, "source_key")


def parse_and_materialize(objects: DataFrame, sep: str = ",") -> ParsedUploads:
    """Split every file into record texts, spread them by file and record
    number, split the fields there (in parallel even when one file holds a
    large share of all records) and checkpoint the records; then checkpoint
    the per-file summary."""
    return summarize(parse_fields(split_text(spread(objects), sep).repartition("source_key", "line"), sep))


def summarize(lines: DataFrame) -> ParsedUploads:
    """Checkpoint split records and their per-file summary."""
    lines = materialize(lines)
    files = materialize(summarize_files(lines))
    size = files.agg(F.count(F.lit(1)), F.coalesce(F.sum(F.greatest(F.size("header"), F.lit(1))), F.lit(0))).first()
    return ParsedUploads(files, lines, *size)


def parseable(files: DataFrame) -> DataFrame:
    """Files with a header line and no record wider than it."""
    return files.where(F.col("header").isNotNull() & ~F.col("too_wide"))


def broadcast_when(df: DataFrame, small: bool) -> DataFrame:
    """``df`` marked for broadcast when ``small`` (a checked size bound)."""
    return F.broadcast(df) if small else df


def records(parsed: ParsedUploads, files: DataFrame | None = None) -> DataFrame:
    """One row per data record of parseable files (of ``files`` if given, a
    subset of the parsed files): ``record_number`` 1..n in file order and
    ``cells`` padded with nulls to the header's width."""
    ok = parseable(parsed.files if files is None else files).select("source_key", "etag", "header")
    data = parsed.lines.where(F.col("line") > 0)
    joined = data.join(broadcast_when(ok, parsed.small), ["source_key", "etag"], "inner")
    pad = F.array_repeat(F.lit(None).cast("string"), F.size("header") - F.size("fields"))
    return joined.select(
        "source_key",
        "etag",
        "source_last_modified",
        "header",
        F.col("line").alias("record_number"),
        F.concat(F.col("fields"), pad).alias("cells"),
    )


# ------------------------------------------------------------------ header names


def column_names(header: Column) -> Column:
    """Safe, unique column names for a header: lower case, each run of
    characters outside a-z/0-9 becomes '_', outer '_' removed, empty names
    become ``col_<position>``, a leading digit gets ``col_``, repeats get
    ``_2``, ``_3``..."""
    return safe_names(header, UPLOAD_NAMES)


def header_names(files: DataFrame) -> DataFrame:
    """One row per header position of every file with a header line."""
    with_header = files.where(F.col("header").isNotNull())
    named = with_header.select("source_key", "etag", "header", column_names(F.col("header")).alias("_names"))
    exploded = named.select("source_key", "etag", "_names", F.posexplode("header").alias("position", "raw_name"))
    return exploded.select(
        "source_key",
        "etag",
        F.col("position").cast("int").alias("position"),
        "raw_name",
        F.element_at("_names", F.col("position") + 1).alias("column_name"),
    )


# ------------------------------------------------------------------ typing


def null_cell(stripped: Column) -> Column:
    return stripped.isNull() | stripped.isin(*NA_TOKENS)


def cells(recs: DataFrame) -> DataFrame:
    """One row per cell: position, stripped text (null for NA tokens)."""
    exploded = recs.select("source_key", "etag", "record_number", F.posexplode("cells").alias("position", "_raw"))
    s = strip(F.col("_raw"))
    return exploded.select(
        "source_key", "etag", "record_number", F.col("position").cast("int"), F.when(~null_cell(s), s).alias("value")
    )


def infer_types(cell_rows: DataFrame) -> DataFrame:
    """Per file and position: 'bigint' if every non-null cell is a signed
    digit string within 64 bits, else 'double' if every one is a decimal or
    scientific number, else 'boolean' if every one is true/false in any case,
    else 'string'; a column without values is 'double'. ``filled`` tells
    whether it has any."""
    v = F.col("value")
    present = v.isNotNull()
    is_int = v.rlike(INTEGER_PATTERN) & v.try_cast("bigint").isNotNull()
    is_num = v.rlike(DECIMAL_PATTERN)
    is_bool = F.lower(v).isin("true", "false")
    agg = cell_rows.groupBy("source_key", "etag", "position").agg(
        F.count_if(present).alias("_n"),
        F.count_if(present & ~is_int).alias("_not_int"),
        F.count_if(present & ~is_num).alias("_not_num"),
        F.count_if(present & ~is_bool).alias("_not_bool"),
    )
    kind = (
        F.when(F.col("_n") == 0, "double")
        .when(F.col("_not_int") == 0, "bigint")
        .when(F.col("_not_num") == 0, "double")
        .when(F.col("_not_bool") == 0, "boolean")
        .otherwise("string")
    )
    return agg.select("source_key", "etag", "position", kind.alias("inferred_type"), (F.col("_n") > 0).alias("filled"))


def column_types(files: DataFrame, cell_rows: DataFrame, small: bool = False) -> DataFrame:
    """Per parseable file and column: position, name, inferred type and
    whether the column has any value.
    With ``small`` (few files) the inferred types are broadcast to the
    header names instead of both being shuffled."""
    names = header_names(parseable(files)).select("source_key", "etag", "position", "column_name")
    types = broadcast_when(infer_types(cell_rows), small)
    return names.join(types, ["source_key", "etag", "position"], "left").withColumns(
        {"inferred_type": F.coalesce(F.col("inferred_type"), F.lit("double")),
         "filled": F.coalesce(F.col("filled"), F.lit(False))}
    )


def file_schemas(files: DataFrame, cell_rows: DataFrame, small: bool = False) -> DataFrame:
    """Per parseable file: ordered column names and inferred types."""
    cols = column_types(files, cell_rows, small)
    return cols.groupBy("source_key", "etag").agg(
        F.sort_array(F.collect_list(F.struct("position", "column_name", "inferred_type"))).alias("columns")
    )


# ------------------------------------------------------------------ cleaning


def _json_value(typed: Column, kind: Column) -> Column:
    """JSON text of one typed cell (:func:`_typed_value`). Null cells and numbers
    that JSON lacks give 'null'."""
    # JSON string literal of the text: the one element of a JSON array.
    wrapped = F.to_json(F.array(typed))
    text = wrapped.substr(F.lit(2), F.length(wrapped) - 2)
    number = F.when(~typed.isin("NaN", "Infinity", "-Infinity"), typed)
    return F.coalesce(F.when(typed.isNotNull(), F.when(kind == "string", text).when(kind == "double", number).otherwise(typed)),
                      F.lit("null"))


def _typed_value(value: Column, kind: Column) -> Column:
    """Text that is the same for equal typed values (0.0 and -0.0, 1 and 1.0
    in a column of decimals), null only for null cells."""
    number = value.try_cast("double") + F.lit(0.0)
    return (
        F.when(kind == "bigint", value.try_cast("bigint").cast("string"))
        .when(kind == "double", number.cast("string"))
        .when(kind == "boolean", F.lower(value))
        .otherwise(value)
    )


def typed_records(recs: DataFrame, schemas: DataFrame, small: bool = False) -> DataFrame:
    """Records with ``values`` (the text of each typed value, in header order),
    ``null_cells`` and ``all_null``. With ``small`` (few files) the per-file
    schemas are broadcast, so records are not shuffled by file."""
    joined = recs.join(broadcast_when(schemas, small), ["source_key", "etag"], "inner")
    stripped = F.transform(F.transform("cells", strip), lambda c: F.when(~null_cell(c), c))
    joined = joined.withColumn("_vals", stripped)
    nulls = F.size(F.filter("columns", lambda col, i: F.element_at(F.col("_vals"), i + 1).isNull()))
    return joined.select(
        "source_key",
        "etag",
        "source_last_modified",
        "record_number",
        F.transform("columns", lambda c, i: _typed_value(F.element_at(F.col("_vals"), i + 1), c["inferred_type"])).alias("values"),
        nulls.cast("bigint").alias("null_cells"),
        (nulls == F.size("columns")).alias("all_null"),
    )


def row_json(values: Column, columns: Column) -> Column:
    """A row as JSON: typed values by column name, in header order, explicit
    nulls."""
    entry = lambda col, i: F.concat(F.lit('"'), col["column_name"], F.lit('":'), _json_value(F.element_at(values, i + 1), col["inferred_type"]))
    return F.concat(F.lit("{"), F.array_join(F.transform(columns, entry), ","), F.lit("}"))


def clean(typed: DataFrame, schemas: DataFrame, small: bool = False, drop_empty: bool = True) -> tuple[DataFrame, DataFrame]:
    """Drop all-null records, keep the first of exact duplicates, number the
    kept rows 1..n per file in file order.

    One grouping on the typed values (all-null records included, flagged)
    yields every count; it is checkpointed so numbering and counting read it
    once. It only keeps numbers beside its keys, so it runs as a hash
    aggregation; the JSON of a kept row is made afterwards, from its values.
    Returns ``(rows, per_file_counts)``: rows are ``source_key,
    source_etag, source_last_modified, row_number, row_json``; counts are per
    file ``raw_rows, dropped_rows, duplicate_rows, cleaned_rows,
    null_cells``.
    """
    if not drop_empty:
        # Keep all-null records as data; they then count as duplicates of
        # each other instead of as dropped rows.
        typed = typed.withColumn("all_null", F.lit(False))
    groups = typed.groupBy("source_key", "etag", "values", "all_null").agg(
        F.min("record_number").alias("first_record"),
        F.count(F.lit(1)).alias("_copies"),
        F.first("null_cells").alias("null_cells"),
        F.first("source_last_modified").alias("source_last_modified"),
    )
    groups = materialize(groups)
    kept = groups.where(~F.col("all_null"))
    numbered = dense_number_within(kept, ["source_key", "etag"], "first_record", "row_number")
    rows = numbered.join(broadcast_when(schemas, small), ["source_key", "etag"]).select(
        "source_key",
        F.col("etag").alias("source_etag"),
        "source_last_modified",
        "row_number",
        row_json(F.col("values"), F.col("columns")).alias("row_json"),
    )
    empty, copies = F.col("all_null"), F.col("_copies")
    counts = groups.groupBy("source_key", "etag").agg(
        F.sum(copies).alias("raw_rows"),
        F.sum(F.when(empty, copies).otherwise(0)).alias("dropped_rows"),
        F.sum(F.when(~empty, copies - 1).otherwise(0)).alias("duplicate_rows"),
        F.count_if(~empty).alias("cleaned_rows"),
        F.sum(F.when(~empty, F.col("null_cells")).otherwise(0)).alias("null_cells"),
    )
    return rows, counts


def quality_metrics(files: DataFrame, counts: DataFrame) -> DataFrame:
    """One row per parseable file; files without records get zeros. Always
    raw = cleaned + dropped + duplicate."""
    ok = parseable(files).select("source_key", "etag")
    joined = ok.join(counts, ["source_key", "etag"], "left")

    def z(c: str) -> Column:
        return F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c)

    return joined.select(
        "source_key",
        F.col("etag").alias("source_etag"),
        z("raw_rows"),
        z("cleaned_rows"),
        z("dropped_rows"),
        z("duplicate_rows"),
        z("null_cells"),
    )


def clean_uploads(objects: DataFrame, drop_empty: bool = True, sep: str = ",") -> tuple[DataFrame, DataFrame, DataFrame]:
    """Parse and clean uploads of any schema in one plan.

    Returns ``(files, rows, metrics)``: the parsed files, the cleaned rows
    (with ``row_json``) and one metrics row per parseable file. With
    ``drop_empty`` false all-null records are kept as rows.
    """
    return clean_parsed(parse_and_materialize(objects, sep), drop_empty)


def clean_parsed(parsed: ParsedUploads, drop_empty: bool = True) -> tuple[DataFrame, DataFrame, DataFrame]:
    """As :func:`clean_uploads` for files that are parsed already."""
    recs = records(parsed)
    cell_rows = cells(recs)
    schemas = file_schemas(parsed.files, cell_rows, parsed.small)
    typed = typed_records(recs, schemas, parsed.small)
    rows, counts = clean(typed, schemas, parsed.small, drop_empty)
    return parsed.files, rows, quality_metrics(parsed.files, counts)


def column_profile(parsed: ParsedUploads, relative_error: float = 0.02) -> DataFrame:
    """Per parseable file and column: name, inferred type, cells, null cells
    (empty or NA tokens after stripping), an estimate of distinct non-null
    values (HyperLogLog++, ``relative_error``) and the shortest and longest
    stripped value. All raw records count, before empty rows or duplicates
    are dropped. One partial aggregation per (file, column), so a huge file
    or column is combined map-side."""
    cell_rows = cells(records(parsed))
    v = F.col("value")
    stats = cell_rows.groupBy("source_key", "etag", "position").agg(
        F.count(F.lit(1)).alias("cells"),
        F.count_if(v.isNull()).alias("null_cells"),
        F.approx_count_distinct(v, relative_error).alias("distinct_estimate"),
        F.min(F.length(v)).alias("min_length"),
        F.max(F.length(v)).alias("max_length"),
    )
    cols = column_types(parsed.files, cell_rows, parsed.small)
    joined = cols.join(broadcast_when(stats, parsed.small), ["source_key", "etag", "position"], "left")
    zero = F.lit(0).cast("bigint")
    return joined.select(
        "source_key",
        "position",
        "column_name",
        "inferred_type",
        F.coalesce(F.col("cells"), zero).cast("bigint").alias("cells"),
        F.coalesce(F.col("null_cells"), zero).cast("bigint").alias("null_cells"),
        F.coalesce(F.col("distinct_estimate"), zero).cast("bigint").alias("distinct_estimate"),
        F.col("min_length").cast("int").alias("min_length"),
        F.col("max_length").cast("int").alias("max_length"),
    )


def phone_rows(rows: DataFrame, column: str = "phone") -> DataFrame:
    """Cleaned rows of files with a ``phone`` column: the value as text and
    with only digits and '+' kept."""
    has = F.col("row_json").rlike('[{,]"' + column + '":')
    raw = F.get_json_object(F.col("row_json"), f"$.{column}")
    return rows.where(has).select(
        "source_key", "row_number", raw.alias("phone_raw"), F.regexp_replace(raw, "[^0-9+]", "").alias("phone")
    )
