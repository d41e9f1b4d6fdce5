"""Text helpers shared by the parsers and the rule matcher."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Every Unicode white space character.
_SPACE = "\t\n\v\f\r \u0085\u00a0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a\u2028\u2029\u202f\u205f\u3000"


def strip_space(col: Column) -> Column:
    """Remove leading and trailing Unicode white space (tabs and no-break spaces included).

    Spark's ``trim`` removes only the space character by itself, which would keep a tab-padded date.
    """
    return F.btrim(col, F.lit(_SPACE))


def is_blank(col: Column) -> Column:
    """True when the text is empty or only white space; NULL stays NULL."""
    return strip_space(col) == F.lit("")


# Characters that never occur in rule patterns in practice; one absent from a given pattern is
# used as the LIKE escape character, so every character of the pattern stays literal.
_ESCAPE_CANDIDATES = "\u0001\u0002\u0003\u0004\u0005\u0006\u0007\u000e\u000f\u0010"


def like_without_escape(text: Column, pattern: str) -> Column:
    """SQL LIKE with '%' and '_' wildcards and no escape character.

    Spark's LIKE treats a backslash as escape; passing an escape character that does not occur
    in the pattern makes every non-wildcard character literal. The pattern stays a literal, so
    Catalyst still rewrites '%x%', 'x%' and '%x' into fast substring tests.
    """
    esc = next((c for c in _ESCAPE_CANDIDATES if c not in pattern), None)
    if esc is None:
        # Every candidate occurs in the pattern: fall back to an anchored regular expression.
        return text.rlike(like_to_regex(pattern))
    return F.like(text, F.lit(pattern), F.lit(esc))


def like_to_regex(pattern: str) -> str:
    """Translate a LIKE pattern (no escape) into an anchored Java regular expression."""
    out = ["(?s)^"]
    literal = []
    for ch in pattern:
        if ch in "%_":
            if literal:
                out.append(r"\Q" + "".join(literal).replace(r"\E", r"\E\\E\Q") + r"\E")
                literal = []
            out.append(".*" if ch == "%" else ".")
        else:
            literal.append(ch)
    if literal:
        out.append(r"\Q" + "".join(literal).replace(r"\E", r"\E\\E\Q") + r"\E")
    out.append(r"\z")
    return "".join(out)
