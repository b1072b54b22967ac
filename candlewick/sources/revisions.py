"""Corrections to daily bars: pick the latest revision per bar and merge it.

Only the newest revision of a (symbol, trade_date) counts (greatest
``revised_at``, then greatest ``revision_id``).  ``delete`` removes the bar;
``upsert`` overwrites the non-NULL values it carries and stamps
``loaded_at`` with ``revised_at``; an upsert for a day without a bar inserts
it when it has a close.  Applying the same revisions twice gives the same
table, so a restarted merge can simply run again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from candlewick.sources.bars import CLEAN_COLUMNS

REVISED_VALUES = ["open", "high", "low", "close", "volume"]


def latest_revisions(revisions: DataFrame) -> DataFrame:
    """The winning revision of every (symbol, trade_date).

    ``row_number() = 1`` over (symbol, trade_date) is planned with a partial
    per-group limit before the shuffle, so repeated revisions of a bar are
    thinned out map-side.
    """
    w = Window.partitionBy("symbol", "trade_date").orderBy(
        F.col("revised_at").desc(), F.col("revision_id").desc()
    )
    return (
        revisions.withColumn("_rank", F.row_number().over(w))
        .where(F.col("_rank") == 1)
        .drop("_rank")
    )


def apply_revisions(clean: DataFrame, revisions: DataFrame) -> DataFrame:
    """Merge the latest revision of every bar into clean bars.

    A full outer join on (symbol, trade_date); both sides are hash
    partitioned on the join key (the revision side is small and AQE turns the
    join into a broadcast when its measured size allows).
    """
    rev = latest_revisions(revisions).select(
        "symbol", "trade_date", "action", "revised_at",
        *[F.col(c).alias(f"rev_{c}") for c in REVISED_VALUES],
    )
    bars = clean.withColumn("_has_bar", F.lit(True))
    joined = bars.join(rev, ["symbol", "trade_date"], "full_outer")
    upsert = F.col("action") == "upsert"
    keep = (
        F.col("action").isNull()
        | (upsert & F.col("_has_bar").isNotNull())
        | (upsert & F.col("_has_bar").isNull() & F.col("rev_close").isNotNull())
    )
    merged = {c: F.when(upsert, F.coalesce(F.col(f"rev_{c}"), F.col(c))).otherwise(F.col(c)) for c in REVISED_VALUES}
    merged["loaded_at"] = F.when(upsert, F.col("revised_at")).otherwise(F.col("loaded_at"))
    return joined.where(keep).withColumns(merged).select(*CLEAN_COLUMNS)
