"""Strict parsing of JSON response bodies."""

from collections.abc import Iterable
from functools import reduce
from operator import and_

from pyspark.sql import Column
from pyspark.sql import functions as F

from skyledger.functions.arrays import bind

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "unreadable",
}


def parse_object(text: Column | str, *members: str) -> Column:
    """Parse a JSON object's ``members``, given as DDL; return null for any other text or on a type mismatch.

    Spark stops parsing after the first JSON value and ignores trailing content. To detect it, the text is
    wrapped in an array and followed by a sentinel element holding its hash. The sentinel is only parsed as
    the second element if nothing trails the object.
    """
    checksum = F.xxhash64(text).cast("string")
    envelope = F.concat(
        F.lit('{"items":['), text, F.lit(',{"_seal":"'), checksum, F.lit('"}]}')
    )
    fields = ", ".join([*members, "_seal string"])

    def unwrap_if_valid(parsed: Column) -> Column:
        items = parsed["items"]
        has_sentinel = (F.array_size(items) == 2) & (
            F.get(items, 1)["_seal"] == checksum
        )
        return F.when(parsed["unreadable"].isNull() & has_sentinel, F.get(items, 0))

    return bind(
        F.from_json(
            envelope,
            f"items array<struct<{fields}>>, unreadable string",
            _STRICT_JSON_OPTIONS,
        ),
        unwrap_if_valid,
    )


def get_member_keys(text: Column | str, member: str) -> Column:
    """Return the keys of a JSON object's ``member``, including null-valued keys, or null if it is not an object."""
    return F.map_keys(parse_object(text, f"{member} map<string, string>")[member])


def has_keys(keys: Column, required_keys: Iterable[str]) -> Column:
    """Check whether ``keys``, as returned by ``get_member_keys``, contains all ``required_keys``."""
    return F.array_size(F.array_except(F.lit(list(required_keys)), keys)).eqNullSafe(0)


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine the conditions with AND, treating null as false."""
    return reduce(and_, conditions).eqNullSafe(True)
