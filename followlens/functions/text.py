"""Column expressions for text: control-character trimming, Java-style
splitting and space tokenisation.

All of them stay inside the JVM (no Python UDF), so they run in whole-stage
code generation next to the scan.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters U+0000 to U+0020: what a Java String.trim() removes.  Spark's
# trim() removes only the space, so the class is spelled out.
CONTROL_CLASS = "[\\x00-\\x20]"


def trim_control(col: Column) -> Column:
    """Remove every leading and trailing character from U+0000 to U+0020.

    A no-break space (U+00A0) or a byte-order mark (U+FEFF) is kept.  NULL
    stays NULL.  ``\\z`` anchors at the very end: ``$`` would also match before
    a final line terminator.
    """
    return F.regexp_replace(col, f"^{CONTROL_CLASS}+|{CONTROL_CLASS}+\\z", "")


def strip_one_cr(col: Column) -> Column:
    """Remove a single trailing carriage return, the rest of a CRLF line end."""
    return F.regexp_replace(col, "\\r\\z", "")


def split_drop_trailing(col: Column, sep: str) -> Column:
    """Split at every occurrence of the single character ``sep`` and drop the
    trailing empty fields, as Java's ``String.split(sep)`` does.

    Leading and inner empty fields are kept.  The empty string gives one empty
    field; a string made only of separators gives no field.
    """
    sep_re = "\\" + sep if sep in ".$^|?*+()[]{}\\" else sep
    stripped = F.regexp_replace(col, f"{sep_re}+\\z", "")
    return (
        F.when(col == "", F.array(F.lit("")))
        .when(stripped == "", F.array().cast("array<string>"))
        .otherwise(F.split(stripped, sep_re, -1))
    )


def split_fields(col: Column, sep: str, keep_trailing: bool = False, limit: int | None = None) -> Column:
    """Split a record at the single character ``sep``.

    By default trailing empty fields are dropped (Java's ``split(sep)``);
    ``keep_trailing`` keeps them (Java's limit -1), and ``limit`` stops
    after ``limit - 1`` splits, the last field holding the rest.
    """
    if limit is not None:
        sep_re = "\\" + sep if sep in ".$^|?*+()[]{}\\" else sep
        return F.split(col, sep_re, limit)
    if keep_trailing:
        sep_re = "\\" + sep if sep in ".$^|?*+()[]{}\\" else sep
        return F.split(col, sep_re, -1)
    return split_drop_trailing(col, sep)


def space_tokens(col: Column) -> Column:
    """Tokens of a line split at every single space U+0020.

    Only U+0020 splits: tabs, other carriage returns, no-break and zero-width
    spaces stay inside tokens.  Empty tokens from leading or doubled spaces
    count, trailing ones do not, an empty line gives one empty token and a
    line of spaces gives none.
    """
    return split_drop_trailing(col, " ")


def first_two_tokens_label(text: Column) -> Column:
    """Token 1, a dash, then token 2 of ``text`` split at single spaces; a
    missing second token is the empty string."""
    parts = F.split(text, " ", 3)
    second = F.when(F.size(parts) >= 2, F.get(parts, 1)).otherwise(F.lit(""))
    return F.concat(F.get(parts, 0), F.lit("-"), second)
