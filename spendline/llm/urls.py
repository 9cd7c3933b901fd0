"""Column expressions for parsing and canonicalizing URLs."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql import functions as F

_URL_PARTS_PATTERN = r"://([^/?#]*)([^?#]*)\??([^#]*)"
# Tracking parameters identify the traffic source and never affect page content.
_TRACKING_PARAM_PATTERN = r"^(?i:utm_[a-z]+|gclid|fbclid|msclkid)(=|$)"
# Percent-encoded unreserved characters (letters, digits and "-._~") are safe to decode (RFC 3986, 2.3).
_UNRESERVED_ESCAPE_PATTERN = "%(2[DE]|3[0-9]|[46][1-9A-F]|[57][0-9A]|5F|7E)"


def _extract_url_part(url: Column, group: int) -> Column:
    return F.coalesce(F.regexp_extract(url, _URL_PARTS_PATTERN, group), F.lit(""))


def url_host(url: Column) -> Column:
    """Extract the text after the first ``://`` up to ``/``, ``?`` or ``#``, lowercasing ASCII only. Empty if absent."""
    return F.translate(_extract_url_part(url, 1), ascii_uppercase, ascii_lowercase)


def url_path(url: Column) -> Column:
    """Extract the path, excluding the query and fragment. Empty for a null URL or one without ``://``."""
    return _extract_url_part(url, 2)


def _normalize_percent_encoding(text: Column) -> Column:
    """Decode percent-encoded unreserved characters and uppercase the remaining escapes."""

    def normalize_escape(chunk: Column) -> Column:
        escape = F.upper(F.regexp_extract(chunk, "^%[0-9A-Fa-f]{2}", 0))
        decoded = F.unhex(F.right(escape, F.lit(2))).cast("string")
        normalized = F.when(
            escape.rlike(_UNRESERVED_ESCAPE_PATTERN), decoded
        ).otherwise(escape)
        return F.concat(normalized, F.substr(chunk, F.length(escape) + 1))

    return F.when(
        text.contains("%"),
        F.array_join(F.transform(F.split(text, "(?=%)"), normalize_escape), ""),
    ).otherwise(text)


def _remove_dot_segments(path: Column) -> Column:
    """Resolve ``.`` and ``..`` segments without going above the root. An empty path becomes ``/``."""

    def apply_segment(acc: Column, segment: Column) -> Column:
        parent = F.left(
            acc, F.length(acc) - F.length(F.substring_index(acc, "/", -1)) - 1
        )
        return (
            F.when(segment == "..", parent)
            .when(segment == ".", acc)
            .otherwise(F.concat_ws("/", acc, segment))
        )

    terminated_path = F.regexp_replace(path, r"(/\.\.?)\z", "$1/")
    return F.aggregate(
        F.split(F.substr(terminated_path, F.lit(2)), "/"), F.lit(""), apply_segment
    )


def canonical_url(url: Column) -> Column:
    """Canonicalize a URL so that equivalent URLs compare equal. Return null for a null URL or one without ``://``.

    The scheme and host are lowercased, percent-encoding is normalized, dot segments are resolved, an empty path becomes
    ``/`` and the query parameters are sorted. Credentials, a default port, tracking parameters and the fragment are
    dropped.
    """
    scheme = F.lower(F.trim(F.substring_index(url, "://", 1)))
    host = F.substring_index(url_host(url), "@", -1)
    authority = (
        F.when(scheme == "http", F.regexp_replace(host, ":80$", ""))
        .when(scheme == "https", F.regexp_replace(host, ":443$", ""))
        .otherwise(host)
    )
    pairs = F.split(_normalize_percent_encoding(_extract_url_part(url, 3)), "&")
    parameters = F.filter(
        pairs, lambda pair: (pair != "") & ~pair.rlike(_TRACKING_PARAM_PATTERN)
    )
    query = F.nullif(F.array_join(F.sort_array(parameters), "&"), F.lit(""))
    base_url = F.concat(
        scheme,
        F.lit("://"),
        authority,
        _remove_dot_segments(_normalize_percent_encoding(url_path(url))),
    )
    return F.when(url.contains("://"), F.concat_ws("?", base_url, query))
