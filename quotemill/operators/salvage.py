"""Bars out of documents that were cut off while being written.

A cut document is the beginning of a JSON text.  Its last, unfinished piece is
taken off and everything still open is closed, which gives a document that the
ordinary bar readers take.  An array that was open gets one more element,
:data:`CUT`: bars from its place on were not complete.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quotemill.operators.bars import FILE_IDS, ITEMS, RAW_COLUMNS, provider_bars

#: Stands at the end of the array in which a document was cut.
CUT = "\0cut"
_STRING = r'"[^"\\]*+(?:\\[\s\S][^"\\]*+)*+"'
# Whole tokens from the start on.  A number or word ends only where something follows.
_WHOLE = rf'^(?:[\s{{}}\[\],:]++|{_STRING}|[^\s{{}}\[\],:"]++(?=[\s\S]))*+'
# One bracket, or all text up to the next one.
_STEP = rf'[{{}}\[\]]|(?:[^{{}}\[\]"]++|{_STRING})++'
# A key whose value is missing, with the comma before it.
_LONE_KEY = rf"(?:,\s*)?{_STRING}\s*:\s*$"
_UNREAD_KEY = rf"(?:,\s*|(?<=\{{)\s*){_STRING}\s*$"
#: Open brackets around one entry of a daily series, its own included.
_ENTRY_DEPTH = 3


def _open_brackets(text: Column) -> Column:
    """Brackets still open at the end of ``text``, outermost first, with their places."""
    start = F.struct(F.lit(1).alias("at"), F.array().cast("array<struct<kind:string,at:int>>").alias("open"))

    def step(state: Column, piece: Column) -> Column:
        opened = F.array_append(state["open"], F.struct(piece.alias("kind"), state["at"].alias("at")))
        closed = F.slice(state["open"], 1, F.greatest(F.size(state["open"]) - 1, F.lit(0)))
        now = F.when(piece.isin("{", "["), opened).when(piece.isin("}", "]"), closed).otherwise(state["open"])
        return F.struct((state["at"] + F.length(piece)).alias("at"), now.alias("open"))

    return F.aggregate(F.regexp_extract_all(text, F.lit(_STEP), F.lit(0)), start, step, lambda s: s["open"])


def close_documents(docs: DataFrame) -> DataFrame:
    """``docs`` with every cut ``payload`` made a whole JSON document again.

    An unfinished entry of a daily series and an array without a complete
    element go; whole documents stay as they are.
    """
    whole = docs.withColumn("_whole", F.regexp_extract("payload", _WHOLE, 0)).withColumn("_open", _open_brackets(F.col("_whole")))
    count = F.size("_open")
    empty_array = (F.element_at("_open", -1)["kind"] == "[") & F.col("_whole").rlike(r"\[\s*$")
    keep = (
        F.when(count == 0, 0)
        .when((F.col("source") == "alpha_vantage") & (count >= _ENTRY_DEPTH), _ENTRY_DEPTH - 1)
        .when(empty_array, count - 1)
        .otherwise(count)
    )
    kept = whole.withColumn("_keep", keep).withColumn(
        "_text", F.when(F.col("_keep") < count, F.expr("left(_whole, _open[_keep].at - 1)")).otherwise(F.col("_whole"))
    )
    innermost = F.expr("get(_open, _keep - 1).kind")
    bare = F.regexp_replace("_text", r",\s*$", "")
    ended = F.when(innermost == "{", F.regexp_replace(F.regexp_replace(bare, _LONE_KEY, ""), _UNREAD_KEY, "")).otherwise(bare)
    scalar_last = (innermost == "[") & ~F.col("_ended").rlike(r"[\[\]{}]\s*$")
    mark = F.when(scalar_last, F.lit(r',"\u0000cut"')).otherwise("")
    closing = F.expr("array_join(transform(reverse(slice(_open, 1, _keep)), x -> if(x.kind = '{', '}', ']')), '')")
    closed = kept.withColumn("_ended", ended).withColumn(
        "payload", F.when(F.col("_keep") == 0, F.col("payload")).otherwise(F.concat("_ended", mark, closing))
    )
    return closed.select(*docs.columns)


def _before_cut(items: Column) -> Column:
    """Raw bars without those at or after the place where their arrays were cut."""
    is_cut = lambda x: F.array_contains(F.array(*[F.coalesce(x[c], F.lit("")) for c in RAW_COLUMNS]), CUT)

    def complete(bound: Column) -> Column:
        cut = F.get(F.filter(bound, is_cut), 0)
        return F.filter(bound, lambda x: cut.isNull() | (x["result_pos"] != cut["result_pos"]) | (x["bar_pos"] < cut["bar_pos"]))

    # A list of one item binds the parsed bars, which are read twice.
    return F.get(F.transform(F.array(items), complete), 0)


def salvaged_bars(docs: DataFrame, ids: tuple[str, ...] = FILE_IDS) -> DataFrame:
    """The bars that documents cut at any place still hold completely.

    ``docs`` and the result are those of :func:`~quotemill.operators.bars.provider_bars`,
    which whole documents give the same bars as.  A bar in parallel arrays is
    complete when each of them has begun and either holds its element or ended
    before it; one of a daily series when its entry was closed.  Text that isn't
    the beginning of a JSON object gives none.
    """
    readers = {source: lambda payload, read=read: _before_cut(read(payload)) for source, read in ITEMS.items()}
    return provider_bars(close_documents(docs), ids, readers)
