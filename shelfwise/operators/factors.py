"""Latent factor models stored as user and book vector tables, and their predictions."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.functions.numeric import dot
from shelfwise.operators.joins import skew_join
from shelfwise.operators.sides import BOOK, SIDES, USER, Side, union_all
from shelfwise.sources.scratch import materialize
from shelfwise.sources.store import Store
from shelfwise.sources.tables import read_tables


@dataclass(frozen=True)
class Factors:
    """One or more models, with a table of ``model_name``, an id and ``features`` per side.

    The id is either the original id or, immediately after training, the dense index.
    """

    users: DataFrame
    books: DataFrame

    @classmethod
    def read(cls, spark: SparkSession, data_dir: str) -> "Factors":
        """Read the saved models from the input tables."""
        return cls(*read_tables(spark, data_dir, "user_factors", "book_factors"))

    @classmethod
    def combine(cls, models: Sequence["Factors"]) -> "Factors":
        """Union models with distinct names into one pair of tables."""
        return cls(*(union_all(model.of(side) for model in models) for side in SIDES))

    def publish(self, store: Store) -> "Factors":
        """Overwrite the store's output with the vectors and return the persisted copy."""
        return Factors(
            *store.publish(user_factors=self.users, book_factors=self.books).values()
        )

    def materialized(self) -> "Factors":
        """Return a copy with both tables materialized for reuse."""
        return Factors(materialize(self.users), materialize(self.books))

    def of(self, side: Side) -> DataFrame:
        """Return the vectors for ``side``."""
        return self.users if side == USER else self.books

    def only(self, model_name: str) -> "Factors":
        """Filter both tables to a single model."""
        return Factors(
            *(self.of(side).filter(F.col("model_name") == model_name) for side in SIDES)
        )

    def for_users(self, users: DataFrame) -> "Factors":
        """Filter the user vectors to those that match a row of ``users``."""
        return Factors(
            self.users.join(users.distinct(), users.columns, "left_semi"), self.books
        )

    def model_names(self) -> DataFrame:
        """Return the distinct ``model_name`` values in the user vectors."""
        return self.users.select("model_name").distinct()

    def predict(self, pairs: DataFrame, keep_cold_books: bool = False) -> DataFrame:
        """Add ``model_name`` and ``prediction``, one row per pair and model that has both vectors.

        The prediction is the unclipped dot product. With ``keep_cold_books``, a model that has a
        user vector but no book vector yields a null prediction instead of no row.
        """
        with_user = self._attach(pairs, USER, [], "inner")
        how = "left" if keep_cold_books else "inner"
        joined = self._attach(with_user, BOOK, ["model_name"], how)
        prediction = dot("user_vector", "book_vector").alias("prediction")
        return joined.select("model_name", *pairs.columns, prediction)

    def score(self, df: DataFrame, output_col: str = "prediction") -> DataFrame:
        """Add the prediction of each row's ``model_name``, or null if either vector is missing."""
        joined = df
        for side in SIDES:
            joined = self._attach(joined, side, ["model_name"], "left")
        return joined.select(
            *df.columns, dot("user_vector", "book_vector").alias(output_col)
        )

    def _attach(
        self, df: DataFrame, side: Side, extra_keys: list[str], how: str
    ) -> DataFrame:
        vectors = self.of(side).withColumnRenamed("features", f"{side.kind}_vector")
        key = side.key if side.key in vectors.columns else side.index
        return skew_join(df, vectors, [*extra_keys, key], how)
