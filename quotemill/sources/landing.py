"""Scans over the landing folder.

The landing folder holds one JSON file per provider, UTC day and symbol:

* ``raw/<source>/YYYY/MM/DD/<symbol>.json`` for accepted documents,
* ``raw/errors/<source>/YYYY/MM/DD/<symbol>.json`` for rejected ones,
* ``raw/checkpoints/checkpoint_<run stamp>.json`` for run summaries.

Every scan here works on a *listing*: a DataFrame with ``path`` (relative to
the folder root), ``modified_at``, ``size_bytes`` and ``content``.  A listing
comes either from a table that already holds the folder's files or from
:func:`read_landing_folder`, which reads real files with Spark and prunes
folders by date through the globs it builds.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quotemill import PROVIDERS
from quotemill.functions.time import run_stamp_time

_DATED = r"^raw/([^/]+)/(\d{4})/(\d{2})/(\d{2})/([^/]+)$"
_DATED_ERROR = r"^raw/errors/([^/]+)/(\d{4})/(\d{2})/(\d{2})/([^/]+)$"
_DOC = r"^raw/([^/]+)/(\d{4})/(\d{2})/(\d{2})/([^/]+)\.json$"
_ERROR_DOC = r"^raw/errors/([^/]+)/(\d{4})/(\d{2})/(\d{2})/([^/]+)\.json$"
_CHECKPOINT = r"^raw/checkpoints/checkpoint_(\d{8}T\d{6}Z)\.json$"


def _folder_date(path: Column, pattern: str) -> Column:
    """The real date of a dated folder, null when the digits are no date."""
    return F.try_to_date(
        F.concat_ws(
            "-",
            F.regexp_extract(path, pattern, 2),
            F.regexp_extract(path, pattern, 3),
            F.regexp_extract(path, pattern, 4),
        ),
        "yyyy-MM-dd",
    )


def _name_ok(name: Column) -> Column:
    """A document name: non-empty and not a hidden or side file."""
    return (F.length(name) > 0) & ~name.startswith(".") & ~name.startswith("_")


def dated_paths(listing: DataFrame) -> DataFrame:
    """Provider, kind and folder date of every dated path, good and bad alike.

    Output: ``path, kind, source, folder_date, file_name`` plus the
    listing's ``modified_at`` and ``size_bytes``.  ``kind`` is ``data`` for
    ``raw/<source>/YYYY/MM/DD/<file>`` and ``error`` for the same layout under
    ``raw/errors/``; ``folder_date`` is null when the digits are not a date.
    """
    path = F.col("path")
    is_error = path.rlike(_DATED_ERROR)
    is_data = path.rlike(_DATED) & ~is_error
    source = F.when(is_error, F.regexp_extract(path, _DATED_ERROR, 1)).otherwise(
        F.regexp_extract(path, _DATED, 1)
    )
    folder_date = F.when(is_error, _folder_date(path, _DATED_ERROR)).otherwise(
        _folder_date(path, _DATED)
    )
    file_name = F.when(is_error, F.regexp_extract(path, _DATED_ERROR, 5)).otherwise(
        F.regexp_extract(path, _DATED, 5)
    )
    return listing.where(is_error | is_data).select(
        "path",
        F.when(is_error, F.lit("error")).otherwise(F.lit("data")).alias("kind"),
        source.alias("source"),
        folder_date.alias("folder_date"),
        file_name.alias("file_name"),
        "modified_at",
        "size_bytes",
    )


def data_files(
    listing: DataFrame,
    start: dt.date | str | None = None,
    end: dt.date | str | None = None,
    sources: Iterable[str] = PROVIDERS,
    keep: tuple[str, ...] = (),
) -> DataFrame:
    """Accepted documents of chosen providers and folder days.

    Output: ``file_path, source, ingest_date, symbol, payload`` and the
    listing's columns named in ``keep``.  A document
    is ``raw/<source>/YYYY/MM/DD/<name>.json`` with a real folder date in
    ``[start, end]`` (both optional), a provider in ``sources`` and a name
    that is not hidden; empty files, side files (``.crc``, ``.json.tmp``)
    and the ``errors`` and ``checkpoints`` folders never qualify.  The
    symbol is the whole file name without ``.json``, case, dots, carets and
    digits kept.
    """
    path = F.col("path")
    wanted = [s for s in sources if s in PROVIDERS]
    source = F.regexp_extract(path, _DOC, 1)
    name = F.regexp_extract(path, _DOC, 5)
    day = _folder_date(path, _DOC)
    cond = path.rlike(_DOC) & source.isin(wanted) & _name_ok(name)
    cond = cond & (F.col("size_bytes") > 0) & day.isNotNull()
    if start is not None:
        cond = cond & (day >= F.lit(start).cast("date"))
    if end is not None:
        cond = cond & (day <= F.lit(end).cast("date"))
    return listing.where(_paths_between(wanted, start, end) & cond).select(
        path.alias("file_path"),
        source.alias("source"),
        day.alias("ingest_date"),
        name.alias("symbol"),
        F.col("content").alias("payload"),
        *keep,
    )


def _paths_between(
    sources: list[str], start: dt.date | str | None, end: dt.date | str | None
) -> Column:
    """Plain bounds on the path, which a Parquet scan can skip row groups by."""
    found = F.lit(not sources or (start is None and end is None))
    if start is None and end is None:
        return found
    path = F.col("path")
    for source in sources:
        first = f"raw/{source}/" + ("" if start is None else f"{start}".replace("-", "/"))
        # "0" follows "/", so this lies behind all files of the last day.
        last = f"raw/{source}0" if end is None else f"raw/{source}/{end}0".replace("-", "/")
        found = found | ((path >= first) & (path < last))
    return found


def error_files(listing: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Rejected documents under ``raw/errors/`` with their error text.

    Output: ``file_path, source, ingest_date, symbol, wrapped, error_text,
    document`` and the columns in ``keep``.  ``wrapped`` tells whether the document is an object whose
    only key is ``error``; ``error_text`` is that value, a string as it is
    and anything else as its JSON text as written in the file.
    """
    path = F.col("path")
    content = F.col("content")
    name = F.regexp_extract(path, _ERROR_DOC, 5)
    day = _folder_date(path, _ERROR_DOC)
    keys = F.json_object_keys(content)
    wrapped = F.coalesce(
        (F.size(keys) == 1) & (F.element_at(keys, 1) == F.lit("error")), F.lit(False)
    )
    # The raw text of the single value, exactly as written in the file.
    raw_value = F.regexp_extract(
        content, r'(?s)^\s*\{\s*"error"\s*:\s*(.*?)\s*\}\s*$', 1
    )
    is_string = raw_value.startswith('"')
    value = F.get_json_object(content, "$.error")
    error_text = F.when(
        wrapped & value.isNotNull(), F.when(is_string, value).otherwise(raw_value)
    )
    return listing.where(
        path.rlike(_ERROR_DOC) & _name_ok(name) & day.isNotNull()
    ).select(
        path.alias("file_path"),
        F.regexp_extract(path, _ERROR_DOC, 1).alias("source"),
        day.alias("ingest_date"),
        name.alias("symbol"),
        wrapped.alias("wrapped"),
        error_text.alias("error_text"),
        content.alias("document"),
        *keep,
    )


def _variant_type(v: Column) -> Column:
    return F.schema_of_variant(v)


def _whole_number(v: Column) -> Column:
    """A variant holding a JSON number with no fraction, as bigint."""
    kind = _variant_type(v)
    numeric = kind.rlike(r"^(BIGINT|INT|SMALLINT|TINYINT|DECIMAL.*|DOUBLE|FLOAT)$")
    as_decimal = F.try_variant_get(v, "$", "decimal(38,10)")
    return F.when(
        numeric & (as_decimal == F.floor(as_decimal)), as_decimal.try_cast("bigint")
    )


def checkpoint_files(listing: DataFrame) -> DataFrame:
    """One typed row per run-summary file in ``raw/checkpoints/``.

    Output: ``path, run_stamp, stamp_time, total, fetched, errors, symbols``.
    Counts are the top-level whole numbers of those names; ``symbols`` is
    the length of the ``per_symbol`` list.  Anything absent, of the wrong
    type, or in a file that is not a JSON object reads as null.
    """
    path = F.col("path")
    doc = F.try_parse_json(F.col("content"))
    is_object = _variant_type(doc).startswith("OBJECT")
    per_symbol = F.try_variant_get(doc, "$.per_symbol", "array<variant>")
    stamp = F.regexp_extract(path, _CHECKPOINT, 1)
    def count(name: str) -> Column:
        return F.when(
            is_object, _whole_number(F.variant_get(doc, f"$.{name}", "variant"))
        )

    return listing.where(path.rlike(_CHECKPOINT)).select(
        "path",
        stamp.alias("run_stamp"),
        run_stamp_time(stamp).alias("stamp_time"),
        count("total").alias("total"),
        count("fetched").alias("fetched"),
        count("errors").alias("errors"),
        F.when(is_object, F.size(per_symbol)).cast("int").alias("symbols"),
    )


_STATUS_FIELDS = ("alpha_status", "yahoo_status", "finnhub_status")
_ERROR_FIELDS = ("alpha_error", "yahoo_error", "finnhub_error")


def checkpoint_per_symbol(listing: DataFrame) -> DataFrame:
    """One row per element of the ``per_symbol`` list of each run summary.

    Output: ``path, position, symbol, alpha_status, yahoo_status,
    finnhub_status, alpha_error, yahoo_error, finnhub_error``.  Strings are
    taken only when the element holds a string; error fields keep their
    JSON text, and a JSON null or absent field gives null.
    """
    path = F.col("path")
    doc = F.try_parse_json(F.col("content"))
    per_symbol = F.try_variant_get(doc, "$.per_symbol", "array<variant>")
    rows = listing.where(path.rlike(_CHECKPOINT)).select(
        "path",
        F.when(_variant_type(doc).startswith("OBJECT"), per_symbol).alias("items"),
    )
    items = rows.select("path", F.posexplode("items").alias("pos", "item"))
    item = F.col("item")

    def text(name: str) -> Column:
        v = F.variant_get(item, f"$.{name}", "variant")
        return F.when(_variant_type(v) == "STRING", F.variant_get(v, "$", "string"))

    def json_text(name: str) -> Column:
        v = F.variant_get(item, f"$.{name}", "variant")
        return F.when(v.isNotNull() & ~F.is_variant_null(v), F.to_json(v))

    return items.select(
        "path",
        (F.col("pos") + 1).cast("int").alias("position"),
        text("symbol").alias("symbol"),
        *[text(f).alias(f) for f in _STATUS_FIELDS],
        *[json_text(f).alias(f) for f in _ERROR_FIELDS],
    )


def _month_folders(start: dt.date | None, end: dt.date | None) -> list[str]:
    """``YYYY/MM`` of every month in a range, or a pattern for all of them."""
    if start is None or end is None:
        return ["*/*"]
    months = range(start.year * 12 + start.month - 1, end.year * 12 + end.month)
    return [f"{m // 12:04d}/{m % 12 + 1:02d}" for m in months]


def _qualified(spark: SparkSession, root: str) -> str:
    """A folder as Spark's file metadata names it."""
    path = spark._jvm.org.apache.hadoop.fs.Path(root.rstrip("/"))
    fs = path.getFileSystem(spark._jsc.hadoopConfiguration())
    return fs.makeQualified(path).toString().rstrip("/")


def read_landing_folder(
    spark: SparkSession,
    root: str,
    start: dt.date | None = None,
    end: dt.date | None = None,
    sources: Iterable[str] = PROVIDERS,
    include_errors: bool = False,
) -> DataFrame:
    """List a real landing folder as a listing DataFrame.

    Only day folders are looked up here, one month at a time where ``start``
    and ``end`` are given; Spark lists the files of those in range.  Files are
    read whole with ``wholetext``; Spark skips names starting with ``.`` or
    ``_``.  Missing folders contribute nothing instead of failing.
    """
    base = root.rstrip("/")
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path
    fs = hadoop_path(base).getFileSystem(spark._jsc.hadoopConfiguration())
    qualified_root = _qualified(spark, base)
    first, last = f"{start or dt.date.min:%Y/%m/%d}", f"{end or dt.date.max:%Y/%m/%d}"
    existing = []
    for kind in ["raw"] + (["raw/errors"] if include_errors else []):
        for source in sources:
            for month in _month_folders(start, end):
                for status in fs.globStatus(hadoop_path(f"{base}/{kind}/{source}/{month}/*")) or []:
                    day = "/".join(status.getPath().toString().split("/")[-3:])
                    if status.isDirectory() and first <= day <= last:
                        existing.append(f"{base}/{kind}/{source}/{day}")
    schema = "path string, modified_at timestamp, size_bytes bigint, content string"
    if not existing:
        return spark.createDataFrame([], schema)
    return _as_listing(spark.read.text(existing, wholetext=True), qualified_root)


def _as_listing(files: DataFrame, qualified_root: str) -> DataFrame:
    """``path`` below the root, ``modified_at, size_bytes, content`` of files read whole."""
    # The metadata path is a URI: percent-encoded, but with '+' left as is.
    encoded = F.regexp_replace(F.col("_metadata.file_path"), r"^file:///", "file:/")
    full = F.url_decode(F.replace(encoded, F.lit("+"), F.lit("%2B")))
    relative = F.substring(full, len(qualified_root) + 2, 1 << 30)
    return files.select(
        relative.alias("path"),
        F.col("_metadata.file_modification_time").alias("modified_at"),
        F.col("_metadata.file_size").alias("size_bytes"),
        F.col("value").alias("content"),
    )


def stream_landing_folder(
    spark: SparkSession,
    root: str,
    sources: Iterable[str] = PROVIDERS,
    files_per_batch: int | None = None,
    max_file_age: str = "7d",
) -> DataFrame:
    """The accepted documents of a real landing folder as a stream of listing rows.

    Every file is read once, when it appears, whatever the date of its folder.
    ``errors/`` and ``checkpoints/`` are never listed.  A file counts as new by
    its time of writing: one that is older than the newest file read by more
    than ``max_file_age`` is passed over, which bounds what the stream remembers.
    """
    reader = spark.readStream.option("wholetext", True).option("maxFileAge", max_file_age)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    base = root.rstrip("/")
    files = reader.text(f"{base}/raw/{{{','.join(sources)}}}/*/*/*/*.json")
    return _as_listing(files, _qualified(spark, base))
