"""The most frequent entries of a count, as many as a task can hold."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from regshift.session import saved

#: Entries are told apart by frequency in so many classes between a number and its double.
CLASSES_AN_OCTAVE = 16


def most_frequent(counted: DataFrame, most: int) -> DataFrame:
    """The rows of highest ``n``: whole classes of like frequency, from the top, as long as ``most`` rows hold them.

    Only a few hundred class sizes reach the driver, whatever the number of rows.
    """
    classed = saved(counted.withColumn("class", F.floor(F.log2("n") * CLASSES_AN_OCTAVE)))
    lowest = None
    for row in sorted(classed.groupBy("class").count().collect(), reverse=True):
        most -= row[1]
        if most < 0:
            break
        lowest = row[0]
    return classed.where(F.lit(False) if lowest is None else F.col("class") >= lowest).drop("class")
