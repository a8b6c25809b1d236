"""Document ids that carry their creation time.

A stored document's ``_id`` is 24 lower-case hex digits whose first 8 are the
epoch second it was ingested. Because fixed-width lower-case hex sorts like
the number it encodes, a time window is also a plain string range on ``_id``,
which Parquet min/max statistics can use to skip row groups.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime, timedelta, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

WELL_FORMED_ID = r"^[0-9a-f]{24}$"
_MAX_ID_SECONDS = 16**8 - 1


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_well_formed_id(id_col="_id") -> Column:
    """True when the id is exactly 24 characters of 0-9 and a-f (never null)."""
    return F.coalesce(_col(id_col).rlike(WELL_FORMED_ID), F.lit(False))


def id_seconds(id_col="_id") -> Column:
    """Epoch seconds in the id's first 8 hex digits; null for malformed ids."""
    c = _col(id_col)
    return F.when(is_well_formed_id(c), F.conv(F.substring(c, 1, 8), 16, 10).cast("long"))


def id_timestamp(id_col="_id") -> Column:
    """Creation time of a document id as a timestamp; null when malformed.

    Malformed ids (upper case, other letters, another length) give null rather
    than a time decoded from whatever hex-looking prefix they have.
    """
    return F.timestamp_seconds(id_seconds(id_col))


def make_document_id(seconds: Column, suffix_hex16: Column) -> Column:
    """Build an id from epoch seconds and 16 hex digits that make it unique."""
    return F.lower(F.concat(F.lpad(F.hex(seconds), 8, "0"), suffix_hex16))


def hex16_from_long(value: Column) -> Column:
    """16 hex digits of a 64-bit value (two's complement for negatives)."""
    return F.lower(F.lpad(F.hex(value), 16, "0"))


def _utc(ts: datetime) -> datetime:
    if ts.tzinfo is None:
        return ts.replace(tzinfo=timezone.utc)
    return ts.astimezone(timezone.utc)


@dataclass(frozen=True)
class IdWindow:
    """A closed time window ``[lo, hi]`` and the id range that selects it."""

    lo: datetime
    hi: datetime
    lo_id: str
    hi_id: str

    def contains(self, id_col="_id") -> Column:
        """Id-range predicate: pushed to the scan as two string comparisons,
        with the format check applied to the rows that pass."""
        c = _col(id_col)
        return (c >= F.lit(self.lo_id)) & (c <= F.lit(self.hi_id)) & is_well_formed_id(c)


def id_window(lo: datetime, hi: datetime) -> IdWindow:
    """The closed window ``[lo, hi]`` and its id range: the lower end rounded
    up and the upper end down to whole seconds, since ids carry whole seconds."""
    lo, hi = _utc(lo), _utc(hi)
    lo_s = min(max(-(-epoch_micros(lo) // 1_000_000), 0), _MAX_ID_SECONDS + 1)
    hi_s = min(epoch_micros(hi) // 1_000_000, _MAX_ID_SECONDS)
    lo_id = ("%08x" % lo_s) + "0" * 16 if lo_s <= _MAX_ID_SECONDS else "g" * 24
    hi_id = ("%08x" % hi_s) + "f" * 16 if hi_s >= 0 else ""
    return IdWindow(lo=lo, hi=hi, lo_id=lo_id, hi_id=hi_id)


def window_bounds(as_of: datetime, minutes: float) -> IdWindow:
    """Turn a run instant and a lookback into ``[as_of - minutes, as_of]`` and
    the id range ``lo_id <= _id <= hi_id`` that selects exactly that window.

    The lower end is rounded up and the upper end down to whole seconds, since
    ids carry whole seconds; both ends are included.
    """
    hi = _utc(as_of)
    return id_window(hi - timedelta(minutes=minutes), hi)


def epoch_micros(ts: datetime) -> int:
    """Microseconds since the epoch; a naive ``ts`` is read as UTC."""
    u = _utc(ts)
    delta = u - datetime(1970, 1, 1, tzinfo=timezone.utc)
    return (delta.days * 86400 + delta.seconds) * 1_000_000 + delta.microseconds


def timestamp_literal(ts: datetime) -> Column:
    """A timestamp literal for ``ts`` (naive means UTC), independent of the
    Python process's local zone."""
    return F.timestamp_micros(F.lit(epoch_micros(ts)))


# An ingested object's id suffix packs (body_id, position) into 64 bits:
# 20 bits of position below 43 bits of body id, so it is unique per object and
# the same on every run over the same responses.
POSITION_BITS = 20
BODY_ID_BITS = 43


def object_document_id(fetched_at: Column, body_id: Column, position: Column) -> Column:
    """Deterministic, time-bearing ``_id`` for the object at ``position`` of
    response ``body_id``; ids outside the packing range raise an error."""
    packed = F.shiftleft(body_id.cast("long"), POSITION_BITS) + position.cast("long")
    fits = (
        body_id.between(0, 2**BODY_ID_BITS - 1)
        & position.between(0, 2**POSITION_BITS - 1)
    )
    checked = F.when(fits, packed).otherwise(
        F.raise_error(F.lit("body_id or position outside the document id range"))
    )
    return make_document_id(F.unix_seconds(fetched_at), hex16_from_long(checked))
