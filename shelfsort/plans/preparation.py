"""From the raw feed to labelled, split, tokenised products.

``ProductData`` gathers the frames most jobs start from; each is made when a
job first asks for it, so a job pays only for the parts it uses.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfsort.functions.split import split_of
from shelfsort.operators import encode, terms
from shelfsort.operators.bayes import ClassInfo, classes_from_index
from shelfsort.operators.products import current_products, fill_defaults
from shelfsort.sources.tables import load_table
from shelfsort.workspace import materialize, new_run_dir


def split_products(prepared: DataFrame) -> DataFrame:
    """Labelled prepared products with their ``split`` (train / test)."""
    return prepared.filter(F.col("product_group").isNotNull()).withColumn("split", split_of(F.col("id")))


@dataclass
class ProductData:
    """Prepared product frames over one feed and one stop-word table."""

    feed: DataFrame
    stop_words: DataFrame
    language: str | tuple[str, ...] | None = terms.DEFAULT_LANGUAGE

    @classmethod
    def load(cls, spark: SparkSession, base_dir: str, language=terms.DEFAULT_LANGUAGE) -> "ProductData":
        return cls(load_table(spark, base_dir, "products"), load_table(spark, base_dir, "stop_words"), language)

    @cached_property
    def current(self) -> DataFrame:
        """Current products, written once: the feed is shuffled once however often a job reads them."""
        spark = self.feed.sparkSession
        return materialize(current_products(self.feed), new_run_dir(spark, "current_products"))

    @cached_property
    def prepared(self) -> DataFrame:
        """Every current product with the label normalised and defaults filled."""
        return fill_defaults(self.current)

    @cached_property
    def labelled(self) -> DataFrame:
        return split_products(self.prepared)

    @property
    def train(self) -> DataFrame:
        return self.labelled.filter(F.col("split") == "train")

    @property
    def test(self) -> DataFrame:
        return self.labelled.filter(F.col("split") == "test")

    @cached_property
    def words(self) -> list[str]:
        return terms.stop_words_for(self.stop_words, self.language)

    def with_terms(self, frame: DataFrame) -> DataFrame:
        return terms.add_terms(frame, self.words)

    @cached_property
    def labels(self) -> DataFrame:
        return encode.label_index(self.train)

    @cached_property
    def classes(self) -> list[ClassInfo]:
        return classes_from_index(self.labels)

    @cached_property
    def n_train(self) -> int:
        return sum(c.n for c in self.classes)

    @cached_property
    def manufacturers(self) -> DataFrame:
        """Training manufacturer index, persisted: it is counted and joined."""
        return encode.manufacturer_index(self.train).persist()

    @cached_property
    def m(self) -> int:
        return self.manufacturers.count()

    def train_tf(self) -> DataFrame:
        return terms.term_frequency(self.with_terms(self.train), keep=("product_group",))

    def idf(self) -> DataFrame:
        return terms.document_frequency(self.train_tf(), self.n_train)
