"""Conversions between a city's registered name, its slug and its display name in the star schema."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# History files are named meteo_<slug>.csv.
FILE_PREFIX = "meteo_"
FILE_SUFFIX = ".csv"


def slug_of(city: Column | str) -> Column:
    """Return the slug that keys a city's history. Names differing only in case or ``_`` versus space share a slug."""
    return F.lower(_replace(city, " ", "_"))


def slug_to_file_name(slug: Column | str) -> Column:
    """Return the history file name for a slug."""
    return F.concat(F.lit(FILE_PREFIX), slug, F.lit(FILE_SUFFIX))


def file_name_to_slug(file_name: Column | str) -> Column:
    """Extract the slug from a history ``.csv`` file name; the prefix is optional."""
    return F.regexp_replace(file_name, rf"\A\Q{FILE_PREFIX}\E|\Q{FILE_SUFFIX}\E\z", "")


def star_name(slug_or_file: Column | str) -> Column:
    """The name shown in the star schema: ``meteo_saint-denis.csv`` becomes ``Saint-Denis``."""
    stem = _replace(_replace(slug_or_file, FILE_PREFIX, ""), FILE_SUFFIX, "")
    return title_case(_replace(stem, "_", " "))


def title_case(text: Column) -> Column:
    """Capitalize every sequence of letters. ``initcap`` only treats spaces as word boundaries."""

    def capitalize(token: Column) -> Column:
        capitalized = F.concat(
            F.upper(F.left(token, F.lit(1))), F.lower(F.substr(token, F.lit(2)))
        )
        return F.when(token.rlike(r"\A\p{L}"), capitalized).otherwise(token)

    tokens = F.regexp_extract_all(text, F.lit(r"\p{L}+|\P{L}+"), 0)
    return F.array_join(F.transform(tokens, capitalize), "")


def _replace(text: Column | str, old: str, new: str) -> Column:
    return F.replace(text, F.lit(old), F.lit(new))
