"""Column expressions shared by several operators."""

from collections.abc import Callable
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql import functions as F

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
_HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"


def null_to_empty(text: Column | str) -> Column:
    return F.coalesce(text, F.lit(""))


def bind_once(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` once per row however often `body` or its array functions reference it."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def digest(text: Column | str) -> Column:
    """Return a 16-byte hash of the text for use as a join or grouping key. Null is hashed as the empty string."""
    return F.unhex(F.substring(F.sha2(null_to_empty(text), 256), 1, 32))


def url_host(url: Column | str) -> Column:
    """Extract the ASCII-lowercased host, from the first `://` up to `/`, `?` or `#`. Empty if there is no `://`."""
    return F.translate(
        F.regexp_extract(null_to_empty(url), _HOST_AND_PATH_PATTERN, 1),
        ascii_uppercase,
        ascii_lowercase,
    )


def url_path(url: Column | str) -> Column:
    """Extract the path, from the end of the host up to `?` or `#`."""
    return F.regexp_extract(null_to_empty(url), _HOST_AND_PATH_PATTERN, 2)
