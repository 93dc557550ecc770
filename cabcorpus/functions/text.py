"""Text column expressions: tokens, word counts and a repeatable hash."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from cabcorpus.functions.columns import as_column

# Everything that is not an ASCII letter is deleted from a counted token.
NON_LETTERS_REGEX = "[^a-zA-Z]+"


def split_on_spaces(text: str | Column) -> Column:
    """Split on the single space U+0020 only: runs of spaces give empty
    tokens, tabs and other white space do not split."""
    return F.split(as_column(text), " ", -1)


def strip_non_letters(token: str | Column) -> Column:
    """Delete every character outside a-z and A-Z (``didn't`` -> ``didnt``)."""
    return F.regexp_replace(as_column(token), NON_LETTERS_REGEX, "")


def clean_tokens(text: str | Column) -> Column:
    """Space-split tokens with non-letters stripped; some may be left empty."""
    return F.transform(split_on_spaces(text), strip_non_letters)


def count_words(text: str | Column) -> Column:
    """Number of maximal runs of non-white-space characters (Unicode white
    space, so a no-break space separates words)."""
    return F.regexp_count(as_column(text), F.lit(r"(?U)\S+")).cast("bigint")


def unit_hash(seed: int, key: str | Column) -> Column:
    """A number in [0, 1) fixed by ``seed`` and ``key``: the first 8 hex digits
    of the MD5 of ``'<seed>:<key>'`` read as an integer, divided by 2**32."""
    text = F.concat(F.lit(f"{seed}:"), as_column(key).cast("string"))
    prefix = F.substring(F.md5(text), 1, 8)
    return F.conv(prefix, 16, 10).cast("bigint") / F.lit(float(2 ** 32))
