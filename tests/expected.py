"""Expected results that require NumPy or multiple DuckDB queries to compute."""

import numpy as np
import pandas as pd
import pyarrow.compute as pc

from tests.support import to_records
from troycast.domain import LABEL, PREDICTORS

PREDICTOR_COLUMNS = list(PREDICTORS)


class LeastSquaresRidge:
    """Ridge regression solved as ordinary least squares with one penalty row per coefficient."""

    def __init__(self, train):
        features = train[PREDICTOR_COLUMNS]
        self.means = features.mean()
        self.intercept = train[LABEL].mean()
        self.scales = features.std(ddof=0).where(features.nunique() > 1, 1.0)
        design_matrix = np.vstack(
            [(features - self.means) / self.scales, np.sqrt(10) * np.eye(11)]
        )
        target = np.concatenate([train[LABEL] - self.intercept, np.zeros(11)])
        self.coefficients = pd.Series(
            np.linalg.lstsq(design_matrix, target)[0], PREDICTOR_COLUMNS
        )

    def predict(self, df):
        return (
            self.intercept
            + (df[PREDICTOR_COLUMNS] - self.means) / self.scales @ self.coefficients
        )

    def terms(self):
        weights = self.coefficients.to_dict() | {"intercept": self.intercept}
        return [
            {"term": term, "coefficient": weight} for term, weight in weights.items()
        ]


def index_by_instrument_month(result):
    return {
        (row["instrument_id"], row["month_start"]): row for row in to_records(result)
    }


def classify_changes(before, after):
    """Diff ``after`` against ``before``; return its rows with ``change_kind``, and deleted keys."""
    old = index_by_instrument_month(before)
    new = index_by_instrument_month(after)

    def values_differ(a, b):
        return (
            abs(a - b) > 1e-9
            if isinstance(a, float) and isinstance(b, float)
            else a != b
        )

    def get_change_kind(key):
        if key not in old:
            return "inserted"
        return (
            "updated"
            if any(map(values_differ, old[key].values(), new[key].values()))
            else "kept"
        )

    return [
        row | {"change_kind": get_change_kind(key)} for key, row in new.items()
    ], old.keys() - new.keys()
