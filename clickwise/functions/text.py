"""Text normalisation used by the site and referrer breakdowns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_OUTER_SPACE = r"(?U)^\s+|\s+$"
_HTTP_HOST = r"(?i)^https?://([^/?#:]*)"


def site_name(domain: Column) -> Column:
    """Domain trimmed of surrounding white space and lower-cased; '' becomes NULL."""
    cleaned = F.lower(F.regexp_replace(domain, _OUTER_SPACE, ""))
    return F.when(cleaned != "", cleaned)


def referer_host(referer: Column) -> Column:
    """Host of an http(s) referrer, lower-cased; NULL for anything else."""
    host = F.lower(F.regexp_extract(referer, _HTTP_HOST, 1))
    return F.when(referer.rlike(_HTTP_HOST) & (host != ""), host)


def utf8_text(payload: Column) -> Column:
    """Message bytes as text, byte for byte; NULL stays NULL."""
    return payload.cast("string")
