"""Text cleaning and labelling expressions (all JVM-side, codegen-friendly)."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# The Unicode White_Space characters: tab to carriage return, space, next line,
# no-break space, ogham space mark, en quad to hair space, line and paragraph
# separators, narrow no-break space, medium mathematical space, ideographic space.
UNICODE_WHITE_SPACE = (
    "\t\n\x0b\x0c\r \x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def unicode_trim(c: Column | str) -> Column:
    """Trim Unicode white space from both ends, keeping case and inner spaces.

    Spark's plain ``trim`` strips only ASCII spaces; ``btrim`` with the full
    white-space set does the job without a regular expression.
    """
    return F.btrim(_col(c), F.lit(UNICODE_WHITE_SPACE))


def blank_to_null(c: Column | str) -> Column:
    """Trimmed text, with an empty result turned into NULL."""
    return F.nullif(unicode_trim(c), F.lit(""))


def yn_flag(c: Column | str) -> Column:
    """Y/N indicator to boolean: trimmed, upper-cased Y is true, N false, else NULL."""
    v = F.upper(unicode_trim(c))
    return F.when(v == "Y", F.lit(True)).when(v == "N", F.lit(False))


def label_or_unknown(c: Column | str, unknown: str = "Unknown") -> Column:
    """Cleaned label with NULL (or blank) read as a literal 'Unknown' member."""
    return F.coalesce(blank_to_null(c), F.lit(unknown))


def classify_keywords(
    c: Column | str,
    rules: Sequence[tuple[Sequence[str], object]],
    default: object,
) -> Column:
    """First matching case-insensitive substring rule wins, else ``default``.

    ``rules`` is an ordered list of (keywords, value); a rule matches when the
    lower-cased text contains any of its keywords.
    """
    lowered = F.lower(_col(c))
    expr = None
    for keywords, value in rules:
        cond = None
        for k in keywords:
            hit = lowered.contains(k.lower())
            cond = hit if cond is None else (cond | hit)
        expr = F.when(cond, F.lit(value)) if expr is None else expr.when(cond, F.lit(value))
    return F.lit(default) if expr is None else expr.otherwise(F.lit(default))


def surrogate_key(namespace: str, c: Column | str) -> Column:
    """Deterministic, namespaced 60-bit integer key of a label.

    The first 15 hex digits of MD5("namespace|label"): stable across rebuilds
    and engines, so a fact can compute its dimension keys without a join.
    """
    digest = F.md5(F.concat(F.lit(namespace + "|"), _col(c)))
    return F.conv(F.substring(digest, 1, 15), 16, 10).cast("bigint")


def exact_in(c: Column | str, values: Sequence[str]) -> Column:
    """Exact, case-sensitive membership that is false (never NULL) for NULL input."""
    return F.coalesce(_col(c).isin(list(values)), F.lit(False))


def decode_labels(c: Column | str, mapping: dict) -> Column:
    """Map a code to a display label supplied by the caller; unknown codes give NULL."""
    pairs = []
    for k, v in mapping.items():
        pairs += [F.lit(k), F.lit(v)]
    return F.try_element_at(F.create_map(*pairs), _col(c))
