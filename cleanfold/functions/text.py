"""Text column expressions.

Java regular expressions read ``\\w``, ``\\d`` and ``\\s`` as ASCII classes
unless the ``(?U)`` flag asks for Unicode classes; every pattern that must
keep accented letters uses it.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

OUTER_WS = r"(?U)^\s+|\s+$"
PUNCT = r"(?U)[^\w\s]"
DIGITS = r"(?U)\d+"
NOT_ASCII_ALNUM_WS = r"(?U)[^A-Za-z0-9\s]"


def strip_ws(s: Column) -> Column:
    """Remove leading and trailing white space, tabs and line breaks included."""
    return F.regexp_replace(s, OUTER_WS, "")


def remove_punctuation(s: Column) -> Column:
    """Delete characters that are neither letters, digits, ``_`` nor white space."""
    return F.regexp_replace(s, PUNCT, "")


def remove_digits(s: Column) -> Column:
    return F.regexp_replace(s, DIGITS, "")


def ascii_only(s: Column) -> Column:
    """Keep only ASCII letters, ASCII digits and white space."""
    return F.regexp_replace(s, NOT_ASCII_ALNUM_WS, "")


def title_case(s: Column) -> Column:
    """Upper-case each letter that starts a word (after any non-letter), lower the rest.

    The string is split before every run of letters; each piece then has its
    letters at the start, so ``initcap`` on the piece would not do (it breaks
    only at spaces).  The first letter of every piece is upper-cased.
    """
    # Mark the start of each letter run: a letter that is first or follows a non-letter.  Lowering
    # comes later, since it can turn one letter into a letter and a mark.
    marked = F.regexp_replace(s, r"(?U)(^|[^\p{L}])(\p{L})", "$1\u0000$2")
    parts = F.split(marked, "\u0000")
    fixed = F.transform(parts, lambda p, i: F.when(i == 0, F.lower(p)).otherwise(
        F.concat(F.upper(F.substring(p, 1, 1)), F.lower(F.substring(p, 2, 1 << 30)))))
    return F.when(s.isNull(), None).otherwise(F.array_join(fixed, ""))


def literal_pattern(text: str) -> str:
    """A Java regex matching ``text`` literally."""
    return "\\Q" + text.replace("\\E", "\\E\\\\E\\Q") + "\\E" if text else ""


def ilike_escape(term: str) -> str:
    """Escape ``%``, ``_`` and the escape character for a LIKE pattern."""
    return term.replace("\\", "\\\\").replace("%", "\\%").replace("_", "\\_")


def contains_ci(s: Column, term: str) -> Column:
    """Case-insensitive, literal containment (Unicode case mapping)."""
    return F.lower(s).contains(F.lower(F.lit(term)))


def starts_with_ci(s: Column, term: str) -> Column:
    return F.lower(s).startswith(F.lower(F.lit(term)))


def ends_with_ci(s: Column, term: str) -> Column:
    return F.lower(s).endswith(F.lower(F.lit(term)))


def replace_first_literal(s: Column, find: str, to: str) -> Column:
    """Replace only the first occurrence of ``find`` (taken literally)."""
    if not find:
        return s
    pos = F.instr(s, find)
    return F.when(pos > 0, F.overlay(s, F.lit(to), pos, F.lit(len(find)))).otherwise(s)


def split_literal(s: Column, delimiter: str) -> Column:
    """Split on a literal delimiter, keeping empty pieces."""
    return F.split(s, literal_pattern(delimiter), -1)


NUMBER_RE = r"^\s*[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?\s*$"


def to_number(s: Column) -> Column:
    """A plain number written as text, else null (``$1``, ``1,0``, ``1d`` are not numbers)."""
    return F.when(s.rlike(NUMBER_RE), F.regexp_replace(s, r"^\s+|\s+$", "").try_cast("double"))


INTEGER_RE = r"^\s*[+-]?\d+\s*$"
