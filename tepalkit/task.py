"""Define the feature, target and key columns of a classification task."""

from __future__ import annotations

from dataclasses import dataclass

from tepalkit.errors import InputError

MEASUREMENTS = ("sepal_length", "sepal_width", "petal_length", "petal_width")
PLANES = {"sepal": MEASUREMENTS[:2], "petal": MEASUREMENTS[2:]}

# Output columns added by training and scoring.
ADDED_COLUMNS = frozenset(
    {"label", "fold", "dataset_type", "prediction", "probability"}
)


@dataclass(frozen=True)
class Task:
    """Predict ``target`` from the numeric ``features``; ``key`` is an optional row identifier column."""

    features: tuple[str, ...]
    target: str
    key: str | None = None

    def __post_init__(self) -> None:
        if not self.features:
            raise InputError("a task needs at least one feature column")
        if len(set(self.columns)) < len(self.columns):
            raise InputError(f"a column is named twice in {self.columns}")
        for name in self.columns:
            if not name.isidentifier():
                raise InputError(
                    f"column {name!r} must be named with letters, digits and '_' only"
                )
            if name in ADDED_COLUMNS and not name == self.target == "label":
                raise InputError(
                    f"column {name!r} clashes with an output column; rename it"
                )

    @property
    def keys(self) -> tuple[str, ...]:
        """The key column as a tuple (empty if there is no key), for unpacking into a ``select``."""
        return (self.key,) if self.key else ()

    @property
    def columns(self) -> tuple[str, ...]:
        return (*self.keys, *self.features, self.target)


FLOWERS = Task(features=MEASUREMENTS, target="species", key="flower_id")
