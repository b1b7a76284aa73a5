"""The order schema, its normalization and business rules, and the one
function that takes raw order records to checked rows.

Every raw order record leaves :func:`check_orders` with exactly one outcome
column value: NULL (passes), ``ValidationError`` (stage ``validate``) or
``TransformError`` (stage ``transform``).  Later operators filter on that
column, so the passing rows and the dead letters partition the input.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidyload.functions.text import MONEY
from tidyload.operators.validate import Field, check_rules, validate

# Declared order fields, in the order failures are reported.
ORDER_FIELDS = (
    Field("order_id", "bigint"),
    Field("customer_id", "bigint", required=False),
    Field("status", "text"),
    Field("total", "money"),
    Field("order_date", "date"),
)
# Raw fields of an order record, as kept in a dead letter's payload.
ORDER_RAW_FIELDS = ("order_id", "customer_id", "status", "total", "currency", "order_date", "updated_at")
# Order statuses the destination accepts, upper case.
KNOWN_STATUSES = ("PENDING", "PAID", "SHIPPED", "DELIVERED", "CANCELLED", "REFUNDED")
# Versions of one order compare by these columns; the greatest wins.
VERSION_ORDER = ("updated_at", "extracted_at", "file_path", "line_no")
# Columns of the order destination table.
DESTINATION_COLUMNS = (
    "order_id", "customer_id", "status", "total", "currency", "order_date",
    "updated_at", "loaded_at", "source_name",
)


def order_rules(statuses: Sequence[str] = KNOWN_STATUSES) -> dict[str, Column]:
    """Rules a schema cannot express; applied to normalized rows."""
    return {
        "total_positive": F.col("total") > F.lit(0),
        "known_status": F.col("status").isin(*statuses),
    }


def keep_raw(df: DataFrame, fields=ORDER_RAW_FIELDS) -> DataFrame:
    """Keep the record as delivered in ``_raw``, before any field is typed."""
    return df.withColumn("_raw", F.struct(*[F.col(c) for c in fields]))


def normalize_orders(df: DataFrame) -> DataFrame:
    """Destination shape: status and currency trimmed and upper-cased."""
    return df.withColumns(
        {
            "status": F.upper(F.trim(F.col("status"))),
            "currency": F.upper(F.trim(F.col("currency"))),
        }
    )


def check_orders(records: DataFrame, statuses: Sequence[str] = KNOWN_STATUSES) -> DataFrame:
    """Validate, normalize and apply the rules to raw order records.

    Adds ``_raw`` (the delivered fields), typed ``order_id``, ``customer_id``,
    ``total`` and ``order_date``, normalized ``status`` and ``currency``,
    ``error_message``, ``failed_rules``, ``stage`` and ``error_type``.
    """
    checked = validate(keep_raw(records), ORDER_FIELDS)
    ruled = check_rules(normalize_orders(checked), order_rules(statuses))
    invalid = F.col("error_message").isNotNull()
    broken = F.size("failed_rules") > F.lit(0)
    return ruled.withColumns(
        {
            "stage": F.when(invalid, F.lit("validate")).when(broken, F.lit("transform")),
            "error_type": F.when(invalid, F.lit("ValidationError")).when(broken, F.lit("TransformError")),
            "error_message": F.when(invalid, F.col("error_message")).when(
                broken, F.concat(F.lit("rules failed: "), F.array_join("failed_rules", ", "))
            ),
        }
    )


def passing(checked: DataFrame) -> DataFrame:
    return checked.where(F.col("error_type").isNull())


def failing(checked: DataFrame) -> DataFrame:
    return checked.where(F.col("error_type").isNotNull())


def raw_total_cents(raw_total: Column) -> Column:
    """Total text times 100 as bigint when it has the money shape, else NULL."""
    t = F.trim(raw_total)
    return F.when(t.rlike(MONEY), (t.try_cast("decimal(38,2)") * 100).try_cast("bigint"))
