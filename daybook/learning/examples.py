"""Operation-level features shared by the models."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daybook.functions.columns import all_not_null
from daybook.functions.payments import is_real_payment

# Use a decimal so that sums do not depend on row order, as they would with doubles.
_LOG_SIZE_TYPE = "decimal(8,6)"


def get_done_operations(transactions: DataFrame, *feature_cols: str) -> DataFrame:
    """Return each operation's earliest completed row between non-test accounts.

    Includes `done_dt`, `feature_cols`, `amount` and `log_size`: log(abs(amount)), or null for 0.
    """
    record = F.struct(F.col("transaction_dt").alias("done_dt"), *feature_cols, "amount")
    return (
        transactions.filter(is_real_payment() & all_not_null("transaction_dt"))
        .groupBy("operation_id")
        .agg(F.min(record).alias("first"))
        .select("operation_id", "first.*")
        .withColumn(
            "log_size",
            F.log(F.abs(F.col("amount").cast("double"))).cast(_LOG_SIZE_TYPE),
        )
    )
