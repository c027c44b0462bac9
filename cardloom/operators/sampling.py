"""Deterministic stratified sampling with an exact sample size per group."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, row_number, shiftright, struct, xxhash64

from cardloom.functions.numbers import floor_divide
from cardloom.operators.joins import broadcast_or_salted_join

# Row hashes are counted in a histogram of 2**12 bins per group.
_BIN_SHIFT = 64 - 12


def stratified_sample(
    df: DataFrame, by: str, key: str, one_in: int, seed: int
) -> DataFrame:
    """Sample ceil(n / ``one_in``) rows from each group of n rows, adding n as ``group_rows``.

    The rows with the lowest hash of the seed and their unique ``key`` are selected, so the sample
    does not depend on input order or partitioning. A histogram of the hashes identifies the cutoff
    bin where each group reaches its sample size, and only the rows in that bin are sorted.
    """
    # Wrap the group key in a struct so the join is null-safe and nulls form their own group.
    hashed_df = df.withColumns(
        {"_group": struct(by), "_draw": xxhash64(lit(seed), key)}
    )
    hashed_df = hashed_df.withColumn("_bin", shiftright("_draw", _BIN_SHIFT))
    group_window = Window.partitionBy("_group")
    bin_size = col("count")
    sample_size = floor_divide(col("group_rows") + (one_in - 1), one_in)
    cutoff_bins_df = (
        hashed_df.groupBy("_group", "_bin")
        .count()
        .withColumn("group_rows", F.sum(bin_size).over(group_window))
        .withColumn(
            "_places",
            sample_size - F.sum(bin_size).over(group_window.orderBy("_bin")) + bin_size,
        )
        .filter(col("_places").between(1, bin_size))
        .select("_group", col("_bin").alias("_last_bin"), "_places", "group_rows")
    )
    joined_df = broadcast_or_salted_join(hashed_df, cutoff_bins_df, ["_group"])
    rank_in_bin = row_number().over(Window.partitionBy("_group").orderBy("_draw", key))
    at_cutoff_df = (
        joined_df.filter(col("_bin") == col("_last_bin"))
        .withColumn("_place", rank_in_bin)
        .filter(col("_place") <= col("_places"))
    )
    columns = [*df.columns, "group_rows"]
    below_cutoff_df = joined_df.filter(col("_bin") < col("_last_bin"))
    return below_cutoff_df.select(*columns).union(at_cutoff_df.select(*columns))
