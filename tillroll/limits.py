"""Size thresholds at which operators switch execution strategy, set through the Spark session config.

Limits affect only the query plan, never the result.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame


@dataclass(frozen=True)
class Limit:
    """A session config key and its default value."""

    setting: str
    default: int

    def of(self, df: DataFrame) -> int:
        """Return the value configured in ``df``'s Spark session, or the default if unset."""
        return int(df.sparkSession.conf.get(self.setting, str(self.default)))


# Maximum rows per join key that may be shuffled to a single task.
HOT_KEY_ROWS = Limit("spark.tillroll.hotKeyRows", 1_000_000)
# Maximum rows per basket to collect into an array. Also the side length of the tiles used to split larger baskets.
MAX_BASKET_ROWS = Limit("spark.tillroll.basketRows", 512)
# Maximum items per set that a similarity search may collect into an array.
MAX_SET_ITEMS = Limit("spark.tillroll.setItems", 2_000)
# Maximum total vector elements that a nearest-neighbour search may broadcast or send to a single task.
MAX_SEARCH_VALUES = Limit("spark.tillroll.searchValues", 2_500_000)
# Maximum total elements in the fixed factor vectors that may be broadcast to solve the other side of a factor model.
MAX_FACTOR_VALUES = Limit("spark.tillroll.factorValues", 2_500_000)
# Maximum photos decoded per batch. Bounds scratch space, file index size and the work lost if the job is interrupted.
MAX_PHOTOS_PER_BATCH = Limit("spark.tillroll.wavePhotos", 1_000_000)
