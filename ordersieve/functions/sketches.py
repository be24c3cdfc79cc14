"""Fixed-size, mergeable HyperLogLog sketches for approximate distinct counts of ids."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# 2^14 registers: at most 16 kB per sketch, with a standard error of 0.8 percent.
LOG2_REGISTERS = 14


def build_hll_sketch(column: str) -> Column:
    """Aggregate the non-null values of `column` into a HyperLogLog sketch.

    Ids are hashed first because the sketch would skip the empty string, which is a valid id.
    """
    hashed = F.when(F.col(column).isNotNull(), F.xxhash64(column))
    return F.hll_sketch_agg(hashed, LOG2_REGISTERS)


def estimate_distinct_count(sketch_col: str) -> Column:
    """Merge the sketches in each group and estimate the number of distinct ids."""
    return F.hll_sketch_estimate(F.hll_union_agg(sketch_col))
