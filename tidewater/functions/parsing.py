"""Parsing of ``id,ts,vc`` reading lines into typed fields plus a rejection reason.

The rule is strict and locale-free:

* the line is split at every comma and trailing empty fields are dropped;
* fewer than three remaining fields is ``missing_field``;
* the second and third field must each be an optional ``+`` or ``-`` followed by ASCII digits
  only (no spaces, CR, decimals, empty fields or non-ASCII digits), else ``bad_number``;
* the second must fit a signed 64-bit integer (``ts``) and the third a signed 32-bit integer
  (``vc``), else ``out_of_range``;
* the id is the first field as is: no trimming, unquoting or case change, and it may be empty;
  extra fields after the third are ignored.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

INTEGER_TEXT = r"\A[+-]?[0-9]+\z"

REASON_MISSING_FIELD = "missing_field"
REASON_BAD_NUMBER = "bad_number"
REASON_OUT_OF_RANGE = "out_of_range"


def parse_reading(c) -> Column:
    """Struct ``<id string, ts bigint, vc int, reason string>``; ``reason`` is null for a good line."""
    line = F.col(c) if isinstance(c, str) else c
    fields = F.split(F.regexp_replace(line, r",+\z", ""), ",", -1)
    n = F.size(fields)
    id_text = F.get(fields, 0)
    ts_text = F.get(fields, 1)
    vc_text = F.get(fields, 2)
    ts = ts_text.try_cast("bigint")
    vc = vc_text.try_cast("int")
    reason = (
        F.when(line.isNull() | (n < 3), F.lit(REASON_MISSING_FIELD))
        .when(~ts_text.rlike(INTEGER_TEXT) | ~vc_text.rlike(INTEGER_TEXT), F.lit(REASON_BAD_NUMBER))
        .when(ts.isNull() | vc.isNull(), F.lit(REASON_OUT_OF_RANGE))
    )
    ok = reason.isNull()
    return F.struct(
        F.when(ok, id_text).alias("id"),
        F.when(ok, ts).alias("ts"),
        F.when(ok, vc).alias("vc"),
        reason.alias("reason"),
    )
