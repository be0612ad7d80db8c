"""The feature specification shared by every job.

A sample is eleven lab measurements and one panel grade. The delivered
delimited files carry them by position, under the header names below; the
tables carry them under the snake_case column names.
"""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class FeatureSpec:
    """Ordered feature columns, the label column and the header names of the file format."""

    features: tuple[str, ...]
    label: str
    header_names: tuple[str, ...]

    def __post_init__(self) -> None:
        if self.label in self.features:
            raise ValueError(f"label column {self.label!r} must not be listed as a feature")
        if len(set(self.features)) != len(self.features):
            raise ValueError("feature columns must be distinct")
        if len(self.header_names) != len(self.features) + 1:
            raise ValueError("header_names must name every feature and then the label")

    @property
    def n_features(self) -> int:
        """Number of feature columns."""
        return len(self.features)

    @property
    def width(self) -> int:
        """Number of columns of a labelled file."""
        return len(self.features) + 1

    @property
    def columns(self) -> tuple[str, ...]:
        """Table column names in file order: the features, then the label."""
        return (*self.features, self.label)


# Header names of the delimited file format, in file order: 11 measurements, then the grade.
WINE_HEADER = (
    "fixed acidity", "volatile acidity", "citric acid", "residual sugar", "chlorides",
    "free sulfur dioxide", "total sulfur dioxide", "density", "pH", "sulphates", "alcohol",
    "quality",
)

# Table column names of the same measurements, in the same order.
WINE_FEATURES = (
    "fixed_acidity", "volatile_acidity", "citric_acid", "residual_sugar", "chlorides",
    "free_sulfur_dioxide", "total_sulfur_dioxide", "density", "ph", "sulphates", "alcohol",
)

WINE = FeatureSpec(features=WINE_FEATURES, label="quality", header_names=WINE_HEADER)

# Grades are whole-number classes; the class index is the grade itself.
MIN_GRADE = 0
MAX_GRADE = 99

DATA_ROLES = ("training", "validation", "test", "unlabelled")
