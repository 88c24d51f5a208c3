"""Column expressions for parsing URLs."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from comeback.llm.workers import lower_ascii

# Common second-level labels under country-code TLDs, as in co.uk or com.br.
SECOND_LEVELS = ("ac", "co", "com", "edu", "go", "gov", "ne", "net", "or", "org")

_HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"
_IP_ADDRESS_PATTERN = r"^(\[.*|[0-9.]+)$"


def extract_host(url: Column) -> Column:
    """Extract the host: the text after the first ``://`` up to ``/``, ``?`` or ``#``.

    ASCII letters are lower-cased. The result is empty if the URL is null or has no ``://``.
    """
    return lower_ascii(
        F.regexp_extract(F.coalesce(url, F.lit("")), _HOST_AND_PATH_PATTERN, 1)
    )


def extract_path(url: Column) -> Column:
    """Extract the path, up to ``?`` or ``#``. It is empty if the URL is null or has no ``://``."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), _HOST_AND_PATH_PATTERN, 2)


def normalise_host(host: Column) -> Column:
    """Strip the credentials, port and trailing dot, as none of them identifies a different site."""
    return F.regexp_replace(F.substring_index(host, "@", -1), r"\.?(:[0-9]*)?$", "")


def label_count(host: Column) -> Column:
    return F.length(host) - F.length(F.replace(host, F.lit("."))) + 1


def last_labels(host: Column, n_labels: Column) -> Column:
    return F.call_function("substring_index", host, F.lit("."), -n_labels)


def public_suffix(host: Column, n_suffix_labels: Column | None = None) -> Column:
    """Return the host's public suffix, or an empty string for an IP address.

    The suffix has ``n_suffix_labels`` labels, defaulting to one, or two for ``SECOND_LEVELS``.
    """
    suffix = last_labels(host, _suffix_labels(host, n_suffix_labels))
    return F.when(host.rlike(_IP_ADDRESS_PATTERN), "").otherwise(suffix)


def registered_domain(host: Column, n_suffix_labels: Column | None = None) -> Column:
    """Return the public suffix plus one label (eTLD+1). IP addresses are returned unchanged."""
    domain = last_labels(host, _suffix_labels(host, n_suffix_labels) + 1)
    return F.when(host.rlike(_IP_ADDRESS_PATTERN), host).otherwise(domain)


def _suffix_labels(host: Column, n_suffix_labels: Column | None) -> Column:
    fallback = 1 + host.rlike(rf"\.({'|'.join(SECOND_LEVELS)})\.[a-z]{{2}}$").cast(
        "int"
    )
    return (
        fallback if n_suffix_labels is None else F.coalesce(n_suffix_labels, fallback)
    )
