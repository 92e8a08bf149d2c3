"""Column expressions for search-server responses."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The part of an index response body that decides success.
SHARDS_SCHEMA = "array<struct<_shards: struct<successful: double, failed: double>, end: bigint>>"
# Strict JSON: no single quotes, no NaN.
STRICT = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def accepted(status_code: Column | str = "status_code", body: Column | str = "body") -> Column:
    """True when the server stored the document.

    A 2xx status and a JSON object body whose ``_shards.successful`` is at
    least 1 and ``_shards.failed`` is 0.  Timeouts (NULL status), HTML error
    pages and anything unparsable are not accepted.
    """
    status = _col(status_code)
    # The body is one JSON object, and nothing else, only if it is the first of
    # two elements: text behind it would keep the marker from being the second.
    # A body can't hold a marker made from its own hash.
    end = F.xxhash64(_col(body))
    marked = F.concat(F.lit("["), _col(body), F.lit(',{"end":'), end.cast("string"), F.lit("}]"))
    parsed = F.from_json(marked, SHARDS_SCHEMA, STRICT)
    shards = F.get(parsed, F.lit(0))["_shards"]
    ok = (
        status.between(200, 299)
        & (F.size(parsed) == 2)
        & (F.get(parsed, F.lit(1))["end"] == end)
        & (shards["successful"] >= 1)
        & (shards["failed"] == 0)
    )
    return F.coalesce(ok, F.lit(False))
