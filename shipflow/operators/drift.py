"""How far one sample of rows has drifted from another, feature by feature."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shipflow.operators.quantiles import grouped_exact_quantiles

LEAST_SHARE = 0.0001  # a smaller share counts as this one, so that no term is infinite
_DECILES = {f"d{k}": k / 10 for k in range(1, 10)}


def drift_report(training: DataFrame, requests: DataFrame, numbers: Sequence[str], texts: Sequence[str]) -> DataFrame:
    """Rows, shares and their part of the population stability index, per feature and bin that occurs in either sample.

    A text is its own bin, 'none' for NULL. A number's bin is how many of the
    nine deciles of the training values are smaller; NULL and NaN count as 0.
    Both samples have all the named columns.
    """

    def stacked(df: DataFrame, sample: str) -> DataFrame:
        values = [F.struct(F.lit(c).alias("feature"), F.nanvl(F.coalesce(F.col(c).cast("double"), F.lit(0.0)), F.lit(0.0)).alias("value")) for c in numbers]
        return df.select(F.lit(sample).alias("sample"), F.inline(F.array(*values)))

    def exact(df: DataFrame, sample: str) -> DataFrame:
        values = [F.struct(F.lit(c).alias("feature"), F.coalesce(F.col(c), F.lit("none")).alias("bin")) for c in texts]
        return df.select(F.lit(sample).alias("sample"), F.inline(F.array(*values)))

    known = stacked(training, "training")
    deciles = grouped_exact_quantiles(known, ["feature"], "value", _DECILES, interpolated=False)
    deciles = deciles.select("feature", F.array(*_DECILES).alias("deciles"))  # one row per feature
    smaller = F.size(F.filter(F.coalesce("deciles", F.array().cast("array<double>")), lambda d: d < F.col("value")))
    binned = known.union(stacked(requests, "requests")).join(F.broadcast(deciles), "feature", "left")
    binned = binned.select("sample", "feature", smaller.cast("string").alias("bin"))
    for df, sample in ((training, "training"), (requests, "requests")):
        binned = binned.union(exact(df, sample))
    counts = binned.groupBy("feature", "bin").agg(
        F.count_if(F.col("sample") == "training").alias("training_rows"), F.count_if(F.col("sample") == "requests").alias("request_rows")
    )
    every = Window.partitionBy("feature")  # by now one row per bin

    def share(rows: str):
        return F.coalesce(F.try_divide(F.col(rows), F.sum(rows).over(every)), F.lit(0.0))

    shares = counts.withColumns({"training_share": share("training_rows"), "request_share": share("request_rows")})
    t, r = (F.greatest(F.col(c), F.lit(LEAST_SHARE)) for c in ("training_share", "request_share"))
    return shares.withColumn("psi_part", (r - t) * F.ln(r / t))
