"""Text normalisation as built-in column expressions (no Python UDF)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from turnstile.config import CHANNEL_LABELS

_EDGE_SPACE = r"(?U)^\s+|\s+$"
_ANY_SPACE_RUN = r"(?U)\s+"
# Printable ASCII words with one space between two of them: most labels look like this and have no white space to mend.
_TIDY = r"^[!-~]+(?: [!-~]+)*\z"
_ASCII = r"^[\x00-\x7F]*\z"
_WORD_START = "\uE000 "


def strip(c: Column) -> Column:
    """Remove leading and trailing Unicode white space (spaces, tabs, no-break spaces)."""
    return F.when(c.rlike(_TIDY), c).otherwise(F.regexp_replace(c, _EDGE_SPACE, ""))


def is_blank(c: Column) -> Column:
    """True when the value is null, empty or only Unicode white space."""
    return c.isNull() | ~c.rlike(r"(?U)\S")


def title_case(c: Column) -> Column:
    """Upper-case every letter that starts the text or follows a non-letter; lower-case every other letter.

    Unlike ``initcap``, a hyphen or an apostrophe also starts a new word ("SAINT-BRIELLE" gives "Saint-Brielle"). ASCII
    text gets a marked space after such characters, so that ``initcap`` does the work; only other text, whose letters
    may change differently within a word, is taken letter by letter, which is over ten times slower.
    """
    marked = F.regexp_replace(c, "([^A-Za-z ])", f"$1{_WORD_START}")
    by_word = F.replace(F.initcap(marked), F.lit(_WORD_START), F.lit(""))
    chars = F.split(c, "")
    cased = F.transform(
        chars,
        lambda ch, i: F.when(
            (i == 0) | ~F.coalesce(F.element_at(chars, i).rlike(r"^\p{L}$"), F.lit(False)), F.upper(ch)
        ).otherwise(F.lower(ch)),
    )
    return F.when(c.isNull(), F.lit(None).cast("string")).when(c.rlike(_ASCII), by_word).otherwise(
        F.array_join(cased, ""))


def standardize_city(c: Column) -> Column:
    """Trim, title-case, then lower every whole word "Of"; inner white space is kept as given."""
    return F.regexp_replace(title_case(strip(c)), r"(?U)\bOf\b", "of")


def canonical_channel(c: Column) -> Column:
    """Collapse white space and map known spellings of a purchase channel to its standard label."""
    squeezed = F.when(c.rlike(_TIDY), c).otherwise(F.regexp_replace(strip(c), _ANY_SPACE_RUN, " "))
    mapping = F.create_map(*[F.lit(x) for pair in CHANNEL_LABELS.items() for x in pair])
    return F.coalesce(F.try_element_at(mapping, F.lower(squeezed)), squeezed)


def blank_to_null(c: Column) -> Column:
    """Null for blank text, otherwise the exact given text."""
    return F.when(is_blank(c), F.lit(None).cast("string")).otherwise(c)
