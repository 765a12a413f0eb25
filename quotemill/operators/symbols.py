"""From a run's typed symbol list to its request plan.

A run is started with a comma-separated list as typed by a person: stray
white space, blank entries, repeats and lower-case spellings included.  The
list is cleaned with array functions inside one row, so this needs no
shuffle; runs that fall back to the default list take it from a scalar
subquery over the watchlist, so there is no join either.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotemill import PROVIDERS
from quotemill.functions.json import strip_space

# Provider selection flags of a run and the provider each one selects.
SELECTION_FLAGS = {
    "alpha_vantage": "only_alpha",
    "yahoo": "only_yahoo",
    "finnhub": "only_finnhub",
}


def default_symbols(watchlist: DataFrame):
    """The watchlist as one array in list order, as a scalar subquery column.

    The watchlist is a short configuration list, so it is evaluated once and
    handed to every task as a value; no join with the runs is needed.
    """
    ordered = F.sort_array(F.collect_list(F.struct("position", "symbol")))
    return watchlist.agg(
        F.transform(ordered, lambda x: x["symbol"]).alias("symbols")
    ).scalar()


def normalize_symbol_list(
    run_requests: DataFrame, watchlist: DataFrame, carry: tuple[str, ...] = ()
) -> DataFrame:
    """The ordered symbols each run requests.

    Output: ``run_id, position, symbol, from_default`` and the run columns
    named in ``carry``.  The typed list is split on commas, each piece
    stripped of white space, blanks dropped and repeats kept once at their
    first place; case is kept.  A run whose list is null or leaves nothing
    requests the watchlist in ascending position.  ``position`` is 1-based.
    Everything happens inside each run's row: no shuffle and no join.
    """
    pieces = F.transform(F.split(F.col("symbols_arg"), ","), strip_space)
    cleaned = F.array_distinct(F.filter(pieces, lambda s: F.length(s) > 0))
    typed = F.coalesce(cleaned, F.array().cast("array<string>"))
    from_default = F.size(typed) == 0
    symbols = F.when(from_default, default_symbols(watchlist)).otherwise(typed)
    return run_requests.select(
        "run_id",
        *carry,
        from_default.alias("from_default"),
        F.posexplode(symbols).alias("pos", "symbol"),
    ).select(
        "run_id",
        (F.col("pos") + 1).cast("int").alias("position"),
        "symbol",
        "from_default",
        *carry,
    )


def selected(source_col: str = "source"):
    """Whether the run selected a provider: all when no flag is set."""
    none_set = ~(F.col("only_alpha") | F.col("only_yahoo") | F.col("only_finnhub"))
    flag = F.coalesce(
        *[
            F.when(F.col(source_col) == F.lit(src), F.col(flag))
            for src, flag in SELECTION_FLAGS.items()
        ]
    )
    return F.coalesce(none_set | flag, F.lit(False))


RUN_FLAGS = ("only_alpha", "only_yahoo", "only_finnhub", "dry_run", "save_summary")


def request_plan(
    run_requests: DataFrame, watchlist: DataFrame, carry: tuple[str, ...] = ()
) -> DataFrame:
    """Every requested symbol of each run paired with each provider.

    Output: ``run_id, symbol, source, selected, position, from_default,
    dry_run, save_summary`` and the run columns in ``carry``.  Providers come from a literal list, so no join
    with a provider table is needed, and the run's flags travel with its
    symbols, so there is no join back on ``run_id`` either.
    """
    symbols = normalize_symbol_list(run_requests, watchlist, carry=(*RUN_FLAGS, *carry))
    return (
        symbols.select(
            "run_id",
            "symbol",
            F.explode(F.array(*[F.lit(p) for p in PROVIDERS])).alias("source"),
            "position",
            "from_default",
            *RUN_FLAGS,
            *carry,
        )
        .select(
            "run_id",
            "symbol",
            "source",
            selected().alias("selected"),
            "position",
            "from_default",
            "dry_run",
            "save_summary",
            *carry,
        )
    )
