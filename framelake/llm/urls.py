"""Column expressions for parsing URLs. They accept any string and never raise an error."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Optional scheme and user info, then the host, an optional port, and the path.
_URL_PATTERN = (
    r"^\s*(?:[A-Za-z][A-Za-z0-9+.-]*://|//)?(?:[^/?#]*@)?"
    r"(\[[^\]/]*\]|[^/?#:\s]*)[^/?#]*([^?#]*)"
)


def host(url: Column) -> Column:
    """Return the lowercase host without user info, port or trailing dot, or "" if unknown."""
    hostname = F.lower(F.regexp_extract(F.coalesce(url, F.lit("")), _URL_PATTERN, 1))
    return F.btrim(hostname, F.lit("."))


def path_segments(url: Column) -> Column:
    """Return the non-empty, URL-decoded path segments, excluding the query and fragment."""
    path = F.trim(F.regexp_extract(F.coalesce(url, F.lit("")), _URL_PATTERN, 2))
    decoded = F.try_url_decode(F.replace(path, F.lit("+"), F.lit("%2B")))
    return F.array_remove(F.split(F.coalesce(decoded, path), "/"), "")
