"""Deterministic, hash-based random numbers."""

from pyspark.sql import Column
from pyspark.sql import functions as F

DEFAULT_SEED = 42


def uniform_draw(seed: int, salt: str, *ids: Column | str) -> Column:
    """Return a uniform value in [0, 1) determined by the seed, the salt and the row's ids.

    Unlike ``rand``, it does not depend on partitioning or row order, so a retried task or a
    rerun on rewritten files gets the same value. Different salts give independent values.
    """
    hashed = F.xxhash64(F.lit(seed), F.lit(salt), *ids)
    return F.shiftrightunsigned(hashed, 11) / float(1 << 53)
