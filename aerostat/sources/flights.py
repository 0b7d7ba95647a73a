"""From delivered flight lines to typed flights.

Three views of the flight table are used by the analyses:

* ``parsed_lines`` - every data line (headers dropped wherever they occur,
  repeated and re-delivered lines kept) with each number parsed on its own:
  a damaged number is missing for the analyses that need it and harmless to
  the others.  The long-standing reports are defined on this view.
* ``typed_flights`` - only the lines that pass validation, typed.  Lines that
  fail go to ``quarantined_lines`` with a reason.
* ``current_flights`` - one row per flight identity: the typed row of its
  latest delivery.  Newer analyses are defined on this view.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from aerostat.functions.numbers import is_numeric_or_missing, parse_int
from aerostat.functions.text import join_fields
from aerostat.schemas import (
    FLIGHT_FIELDS,
    FLIGHT_HEADER_WORD,
    FLIGHT_IDENTITY,
    FLIGHT_META_FIELDS,
    FLIGHT_MISSING,
    FLIGHT_NUMERIC_FIELDS,
    FLIGHT_TEXT_FIELDS,
)


def data_lines(raw: DataFrame) -> DataFrame:
    """Drop header lines, which may occur anywhere (each file starts with one)."""
    return raw.where(~F.col("year").eqNullSafe(FLIGHT_HEADER_WORD))


def parsed_lines(raw: DataFrame) -> DataFrame:
    """Data lines with every numeric field parsed independently.

    Text fields are kept exactly as delivered (``tail_num`` may be ``NA``).
    Column pruning keeps only the fields a query reads, so the parse cost is
    paid only for those.
    """
    cols = [
        parse_int(f).alias(f) if f in FLIGHT_NUMERIC_FIELDS else F.col(f)
        for f in FLIGHT_FIELDS
    ]
    return data_lines(raw).select(*cols, *FLIGHT_META_FIELDS)


def first_null_field() -> Column:
    """Name of the first of the 29 fields, in file order, that is NULL."""
    return F.coalesce(*[F.when(F.col(f).isNull(), F.lit(f)) for f in FLIGHT_FIELDS])


def first_bad_number_field() -> Column:
    """Name of the first numeric field holding neither ``NA`` nor an integer."""
    return F.coalesce(
        *[
            F.when(~is_numeric_or_missing(f, FLIGHT_MISSING), F.lit(f))
            for f in FLIGHT_NUMERIC_FIELDS
        ]
    )


# The numeric fields joined by commas must read ``NA`` or a signed integer,
# field after field.  One pattern per line costs far less than one per field.
# A comma inside a field changes the number of items, so it cannot pass.
def _row_of(number: str) -> str:
    return rf"^(?:(?>NA|{number}),){{{len(FLIGHT_NUMERIC_FIELDS) - 1}}}(?>NA|{number})\z"


_NUMERIC_ROW_PATTERN = _row_of("-?[0-9]+")
_SHORT_NUMBERS_PATTERN = _row_of("-?0*[0-9]{1,9}")  # of at most nine digits, which always fit 32 bits


def is_valid_line() -> Column:
    """True when all 29 fields are present and every numeric field holds
    ``NA`` or a 32-bit integer; never NULL.

    The numeric fields are checked with one pattern over their comma-joined
    text.  Only lines with a number of ten digits or more, which may exceed 32
    bits, have each number cast as well.  This keeps the generated code small
    enough for the JVM to compile, whatever the session's settings.
    """
    cond = F.lit(True)
    for f in FLIGHT_FIELDS:
        cond = cond & F.col(f).isNotNull()
    joined = F.concat_ws(",", *[F.col(f) for f in FLIGHT_NUMERIC_FIELDS])
    fits = F.forall(F.split(joined, ","), lambda x: (x == F.lit(FLIGHT_MISSING)) | x.try_cast("int").isNotNull())
    return cond & (joined.rlike(_SHORT_NUMBERS_PATTERN) | (joined.rlike(_NUMERIC_ROW_PATTERN) & fits))


def with_rejection(lines: DataFrame) -> DataFrame:
    """Add ``reason`` and ``bad_field`` to lines known to be invalid.

    ``short_line`` names the first NULL field; otherwise ``bad_number``
    names the first numeric field that is neither ``NA`` nor an integer.
    """
    null_field = first_null_field()
    return lines.withColumn(
        "reason", F.when(null_field.isNotNull(), F.lit("short_line")).otherwise(F.lit("bad_number"))
    ).withColumn("bad_field", F.coalesce(null_field, first_bad_number_field()))


def valid_lines(raw: DataFrame) -> DataFrame:
    """Data lines that pass validation, still as delivered text."""
    return data_lines(raw).where(is_valid_line())


def invalid_lines(raw: DataFrame) -> DataFrame:
    """Data lines that fail validation, with ``reason`` and ``bad_field``."""
    return with_rejection(data_lines(raw).where(~is_valid_line()))


def typed_columns() -> list[Column]:
    """Typed projection of a valid line.

    Numbers become INT (``NA`` becomes NULL, leading zeros are ignored),
    ``tail_num`` ``NA`` and an empty ``cancellation_code`` become NULL, and
    other text is unchanged.
    """
    cols = []
    for f in FLIGHT_FIELDS:
        if f == "tail_num":
            cols.append(F.nullif(F.col(f), F.lit(FLIGHT_MISSING)).alias(f))
        elif f == "cancellation_code":
            cols.append(F.nullif(F.col(f), F.lit("")).alias(f))
        elif f in FLIGHT_TEXT_FIELDS:
            cols.append(F.col(f))
        else:
            # Only text already known to be NA or an integer reaches the cast;
            # NA is mapped first because a failing cast is far slower.  The
            # projection is a CASE rather than the bare cast the validity
            # filter uses, which keeps the optimizer's constraint inference
            # from multiplying over the aliased fields.
            c = F.col(f)
            cols.append(F.when(c != F.lit(FLIGHT_MISSING), c.try_cast("int")).alias(f))
    return cols + [F.col(m) for m in FLIGHT_META_FIELDS]


def typed_flights(raw: DataFrame) -> DataFrame:
    """One typed row per valid data line; repeated lines are kept."""
    return valid_lines(raw).select(*typed_columns())


def quarantined_lines(raw: DataFrame) -> DataFrame:
    """One row per invalid data line: its file, arrival, reason and text."""
    return (
        invalid_lines(raw)
        .select(
            "source_file",
            "received_at",
            "reason",
            "bad_field",
            join_fields(FLIGHT_FIELDS).alias("line_text"),
        )
    )


def latest_per_identity(typed: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """Keep, per flight identity, the row of the latest delivery.

    The latest delivery is the greatest ``(received_at, source_file)``; lines of one
    flight within a file are identical, so it does not matter which of them stays.
    Only the identity, those two fields and the columns that a query reads are
    shuffled, since Catalyst prunes all others below the window.
    """
    latest_first = Window.partitionBy(*(keys or FLIGHT_IDENTITY)).orderBy(F.desc("received_at"), F.desc("source_file"))
    return typed.withColumn("_place", F.row_number().over(latest_first)).where("_place = 1").drop("_place")


def current_flights(raw: DataFrame) -> DataFrame:
    """One typed row per flight identity: the latest delivery wins.

    A flight's versions are brought together before any are dropped.  Few flights are
    delivered twice, so sorting the lines where they are read, to drop some early, would
    only fill the memory of those tasks.  With their number given, Spark does not merge the
    partitions: narrow rows shrink so well on the way that a merged one takes far more memory
    than its size tells.
    """
    partitions = int(raw.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return latest_per_identity(typed_flights(raw).repartition(partitions, *FLIGHT_IDENTITY))
