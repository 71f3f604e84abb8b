"""A linear chain of step regressors evaluated as Spark column expressions.

Step k's prediction is an intercept plus a weighted sum of feature columns and
of earlier steps' predictions (``pred_step_j``).  Because every step is a plain
expression, scoring stays inside whole-stage code generation and needs no
shuffle.  The chain never reads ``returns`` or a label.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class LinearStep:
    intercept: float
    weights: dict[str, float] = field(default_factory=dict)


@dataclass(frozen=True)
class LinearChain:
    steps: tuple[LinearStep, ...]

    def inputs(self) -> list[str]:
        names = []
        for s in self.steps:
            names += [c for c in s.weights if not c.startswith("pred_step_") and c not in names]
        return names

    def step_expressions(self) -> list[Column]:
        exprs: list[Column] = []
        for k, step in enumerate(self.steps, start=1):
            total = F.lit(float(step.intercept))
            for name, w in step.weights.items():
                if name.startswith("pred_step_"):
                    j = int(name.rsplit("_", 1)[1])
                    if j >= k:
                        raise ValueError(f"step {k} may only use earlier predictions, not {name}")
                    term = exprs[j - 1]
                else:
                    if name == "returns" or name.startswith("y_step_"):
                        raise ValueError(f"a chain may not read {name}")
                    term = F.col(name)
                total = total + F.lit(float(w)) * term
            exprs.append(total)
        return exprs

    def transform(self, df: DataFrame, keep: list[str] | None = None) -> DataFrame:
        """Append pred_step_1..n to ``df`` (or to the ``keep`` columns only)."""
        preds = [e.alias(f"pred_step_{k}") for k, e in enumerate(self.step_expressions(), start=1)]
        base = [F.col(c) for c in (keep if keep is not None else df.columns)]
        return df.select(*base, *preds)


def fixed_chain(steps: int = 5) -> LinearChain:
    """The fixed chain every job uses when it needs a model without training:
    step 1 = 0.0001 + 0.1·lag1 − 0.05·lag2 + 0.02·lag3 + 0.01·roc_10, and step
    k > 1 = 0.0001 + 0.3·pred_step_(k−1) + 0.05·lag1."""
    first = LinearStep(0.0001, {"returns_lag1": 0.1, "returns_lag2": -0.05,
                                "returns_lag3": 0.02, "roc_10": 0.01})
    rest = [LinearStep(0.0001, {f"pred_step_{k - 1}": 0.3, "returns_lag1": 0.05})
            for k in range(2, steps + 1)]
    return LinearChain(tuple([first] + rest))
