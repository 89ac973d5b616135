"""String expressions: slugs, number parsing, word tokens and chart labels.

All helpers build JVM-side Column expressions, so they stay inside whole-stage
code generation; none of them is a Python UDF.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# ASCII white space (space, tab, line breaks, vertical tab, form feed) at either end.
_EDGE_SPACE = r"\A\s+|\s+\z"
# An optional sign, digits and at most one decimal point, with at least one digit.
_PLAIN_NUMBER = r"^[+-]?(\d+\.?\d*|\.\d+)\z"
# A whole number with an optional sign.
_PLAIN_INTEGER = r"^[+-]?\d+\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_space(c: Column | str) -> Column:
    """Remove leading and trailing white space (spaces, tabs, line breaks)."""
    return F.regexp_replace(_col(c), _EDGE_SPACE, "")


def slug_of(c: Column | str) -> Column:
    """Content slug of a URL, path, event label or search query.

    Steps, in order: strip white space; drop one trailing '/'; keep the text
    after the last '/'; cut at the first '?'; strip again; empty becomes NULL.
    Case, '#' fragments and file extensions are kept, so '/a/b?next=/c' gives
    'c' and '/a/b/?x=1' gives NULL.
    """
    s = strip_space(c)
    s = F.when(s.endswith(F.lit("/")), s.substr(F.lit(1), F.char_length(s) - 1)).otherwise(s)
    s = F.substring_index(s, "/", -1)
    s = F.substring_index(s, "?", 1)
    s = strip_space(s)
    return F.nullif(s, F.lit(""))


def parse_number(c: Column | str) -> Column:
    """Read report text as a double.

    Only an optional sign, digits and at most one decimal point are numbers;
    grouped ('1,234'), padded, empty or NULL text gives NULL.
    """
    c = _col(c)
    return F.when(c.rlike(_PLAIN_NUMBER), c.try_cast("double"))


def parse_integer(c: Column | str) -> Column:
    """Read already-trimmed text as a bigint, or NULL when it is not a whole number."""
    c = _col(c)
    return F.when(c.rlike(_PLAIN_INTEGER), c.try_cast("bigint"))


def word_tokens(c: Column | str) -> Column:
    """Lower-cased words split on white space, with empty tokens removed."""
    return F.array_remove(F.split(F.lower(_col(c)), r"\s+"), "")


def chart_label(c: Column | str, capitals: tuple[str, ...] = ("ipa",)) -> Column:
    """Title-case a group name for a chart key.

    Each white-space separated word is lower-cased with its first letter upper,
    except words listed in ``capitals`` (compared lower-cased), which are written
    in capitals. Words are joined by one space.
    """
    words = word_tokens(c)
    caps = F.array(*[F.lit(w.lower()) for w in capitals]) if capitals else F.array().cast("array<string>")

    def one(w: Column) -> Column:
        return F.when(F.array_contains(caps, w), F.upper(w)).otherwise(
            F.concat(F.upper(F.substring(w, 1, 1)), F.substring(w, 2, 1 << 30))
        )

    return F.array_join(F.transform(words, one), " ")
