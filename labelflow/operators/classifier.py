"""A fitted linear text classifier over term and sentiment features."""

from __future__ import annotations

from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, get, posexplode

from labelflow.cluster.ordering import with_rank
from labelflow.cluster.session import create_small_df
from labelflow.cluster.sizing import SizedFrame
from labelflow.functions.common import string_array
from labelflow.operators.sentiment import SentimentScaling
from labelflow.settings import MAIN_RULES, TermSettings


class ModelClass(NamedTuple):
    """A class label with its intercept and sentiment coefficient."""

    label: str
    intercept: float
    sentiment_coef: float


@dataclass(frozen=True)
class Classifier:
    """Model state for scoring. ``terms`` has ``term``, ``idf`` and per-class ``coefs`` columns."""

    term_settings: TermSettings
    terms: SizedFrame
    lexicon: SizedFrame
    scaling: SentimentScaling
    classes: tuple[ModelClass, ...]
    sentiment_rules: str = MAIN_RULES

    @property
    def labels(self) -> list[str]:
        """The class labels, in order."""
        return [model_class.label for model_class in self.classes]

    def coefficients(self) -> DataFrame:
        """Return one row per label and feature: terms in code-point order, sentiment, intercept."""
        ranked_terms_df = with_rank(self.terms, ["term"], "place").select(
            "place", "term", "coefs"
        )
        non_term_coefs = {
            "<sentiment>": [model_class.sentiment_coef for model_class in self.classes],
            "<intercept>": [model_class.intercept for model_class in self.classes],
        }
        records = [
            {"place": rank, "term": name, "coefs": coefs}
            for rank, (name, coefs) in enumerate(
                non_term_coefs.items(), start=self.terms.rows + 1
            )
        ]
        schema = "place bigint, term string, coefs array<double>"
        features_df = ranked_terms_df.union(
            create_small_df(ranked_terms_df.sparkSession, records, schema)
        )
        return features_df.select("*", posexplode("coefs")).select(
            get(string_array(self.labels), "pos").alias("label"),
            (col("place") - 1).cast("int").alias("feature_index"),
            col("term").alias("feature"),
            col("col").alias("coefficient"),
        )
