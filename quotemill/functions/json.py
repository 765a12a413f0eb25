"""JSON predicates over document text.

Provider answers are kept as text and inspected with Spark's JSON functions,
which run inside whole-stage code generation.  Those functions stop at the end
of the first value and some take single quotes, so :func:`is_json` reads the
text inside a list and inside an object, one of which ends wrongly if anything
is left over.  Of repeated keys the last value wins.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# White space removed around typed symbols and header values: ASCII white
# space, the Unicode space separators and the extra controls that Python's
# str.strip() also removes.
_SPACE_CLASS = r"[\s\p{Z}\x{1C}-\x{1F}\x{85}]"


def strip_space(col: Column) -> Column:
    """Remove leading and trailing white space, Unicode spaces included."""
    return F.regexp_replace(col, rf"^{_SPACE_CLASS}+|{_SPACE_CLASS}+$", "")


def top_level_keys(col: Column) -> Column:
    """Array of the top-level keys of a JSON object, null for anything else."""
    return F.json_object_keys(col)


def is_json(col: Column) -> Column:
    """True when the whole text is one JSON value (object, array, scalar or null).

    A text that closes the list around it early can't close an object in the
    same place, and the other way round.  Only a text with a single quote in it
    needs a third reading, which takes no names or texts in single quotes.
    """
    item = F.concat(F.lit("["), col, F.lit("]"))
    member = F.concat(F.lit('{"x":'), col, F.lit("}"))
    strict = F.from_json(item, "array<string>", {"allowSingleQuotes": "false"})
    return F.coalesce(
        (F.json_array_length(item) == 1)
        & (F.size(F.json_object_keys(member)) == 1)
        & (~F.contains(col, F.lit("'")) | strict.isNotNull()),
        F.lit(False),
    )


def is_json_object(col: Column) -> Column:
    """True when the text is a JSON object."""
    return F.coalesce(F.json_object_keys(col).isNotNull(), F.lit(False))


def is_json_null(col: Column) -> Column:
    """True when the text is the JSON literal ``null``."""
    return F.coalesce(col.rlike(r"^\s*null\s*$"), F.lit(False))


def has_key(keys: Column, key: str) -> Column:
    """True when an array of object keys holds ``key``; false for null."""
    return F.coalesce(F.array_contains(keys, F.lit(key)), F.lit(False))
