"""Column expressions that extract URL components. Each returns null if the component is missing."""

from pyspark.sql import Column
from pyspark.sql.functions import lit, lower, nullif, regexp_extract


def _extract_or_null(text: Column, pattern: str) -> Column:
    return nullif(regexp_extract(text, pattern, 1), lit(""))


def extract_host(url: Column) -> Column:
    """Extract the lower-case host, without credentials, port or a leading `www.`."""
    return _extract_or_null(
        lower(url),
        r"^\s*(?:[a-z][a-z0-9+.-]*:)?//(?:[^/?#@]*@)?(?:www\.)?(\[[^\]]*\]|[^/?#:\s]*)",
    )


def extract_domain(host: Column) -> Column:
    """Extract the registered domain: the host's last two labels, or three for a suffix such as `co.uk`."""
    return _extract_or_null(
        host,
        r"(?:^|\.)([^.]+(?:\.(?:ac|co|com|edu|gov|net|org)\.[a-z]{2}|\.[^.]+)?)\.?$",
    )


def extract_tld(host: Column) -> Column:
    """Extract the top-level domain."""
    return _extract_or_null(host, r"\.([a-z][^.]*)\.?$")
