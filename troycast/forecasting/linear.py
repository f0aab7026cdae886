"""Rolling a linear model forward month by month, within the JVM.

The whole recursion of a state is one ``aggregate`` over its steps, written in the same formulas
that derive the predictors elsewhere. It needs no Python worker, no shuffle and no loop of jobs, and
its plan is the same for any horizon.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from troycast.domain import MACRO_PREDICTORS
from troycast.functions.prices import clip_return, apply_log_return
from troycast.functions.series import history_predictors
from troycast.functions.sql import struct_expr
from troycast.models.ridge import RidgeModel
from troycast.operators.frames import derive, project

_STATE_COLUMNS = ("prices", "horizon", *MACRO_PREDICTORS)


def forecast_linear_recursive(states: DataFrame, model: RidgeModel) -> DataFrame:
    """One row per state and ``step_no`` from 1 to its ``horizon``.

    A state has positive ``prices``, oldest first, and the frozen economic predictors. Its other
    columns are passed on. Each row adds the step's clipped ``predicted_return``, whether it was
    ``clipped``, and the ``price`` reached.
    """
    predicted = model.prediction(history_predictors("path.prices"))
    next_price = apply_log_return(
        "element_at(path.prices, -1)", clip_return("unclipped")
    )
    longer = struct_expr(
        prices=f"array_append(path.prices, {next_price})",
        returns="array_append(path.returns, unclipped)",
    )
    pair = struct_expr(unclipped="r", price="p")
    # Passing the return through a one-element array computes it once, not once per mention.
    path = f"""aggregate(
        sequence(1, horizon),
        {struct_expr(prices="prices", returns="array()::array<double>")},
        (path, step_no) -> transform(array({predicted}), unclipped -> {longer})[0],
        path -> zip_with(path.returns, slice(path.prices, -horizon, horizon), (r, p) -> {pair}))"""
    steps = states.filter("horizon > 0").selectExpr(
        "*", f"posexplode({path}) AS (place, step)"
    )
    return project(
        derive(steps, predicted_return=clip_return("step.unclipped")),
        *states.drop(*_STATE_COLUMNS).columns,
        step_no="place + 1",
        predicted_return="predicted_return",
        clipped="predicted_return <> step.unclipped",
        price="step.price",
    )
