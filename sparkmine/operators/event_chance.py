"""How likely an event is, learnt from rows where it is known whether it took place."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Stands for a missing value; trees can split it off from all real ones.
UNKNOWN = -1e6


def number_or_unknown(value: Column) -> Column:
    """``value`` as a number; ``UNKNOWN`` if it is null, NaN or no number."""
    number = value.try_cast("double")
    return F.when(number.isNull() | F.isnan(number), F.lit(UNKNOWN)).otherwise(number)


def event_chance(known: DataFrame, wanted: DataFrame, event: str, place: str, numbers: dict[str, Column],
                 key: Sequence[str], seed: int = 42) -> DataFrame:
    """``wanted`` with ``chance``, from 0 to 1, learnt by a random forest from ``known``.

    ``event`` is a boolean column of ``known``, without nulls. The forest sees the
    ``numbers`` and how common the event is at the row's ``place``. If all or none
    of the known rows have the event, every chance is 1 or 0; without known rows it is 0.
    ``key`` orders the known rows, so that equal rows give an equal forest.
    """
    from pyspark.ml.classification import RandomForestClassifier
    from pyspark.ml.functions import array_to_vector, vector_to_array

    happened = F.col(event).cast("double")
    low, high = known.agg(F.min(happened), F.max(happened)).first()
    if low is None or low == high:
        return wanted.withColumn("chance", F.lit(low or 0.0))
    places = known.groupBy(place).agg(F.avg(happened).alias("_share"))

    def with_vector(rows: DataFrame) -> DataFrame:
        found = F.array(number_or_unknown(F.col("_share")), *map(number_or_unknown, numbers.values()))
        return rows.join(places, place, "left").withColumn("_vector", array_to_vector(found))

    parts = int(known.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    train = (with_vector(known).select(*key, "_vector", happened.alias("_event"))
             .repartition(parts, *key).sortWithinPartitions(*key))
    # Leaves of some size keep the shares in them close to real chances.
    forest = RandomForestClassifier(featuresCol="_vector", labelCol="_event", numTrees=30, maxDepth=8,
                                    minInstancesPerNode=20, seed=seed, probabilityCol="_chances",
                                    rawPredictionCol="_votes", predictionCol="_guess").fit(train)
    return (forest.transform(with_vector(wanted))
            .select(*wanted.columns, vector_to_array("_chances")[1].alias("chance")))
