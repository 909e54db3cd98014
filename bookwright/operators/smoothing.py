"""Exponential moving averages (EMAs) over long series, computed without a sequential pass.

With decay ``d = 1 - weight``, the recurrence ``y[t] = u[t] + d * y[t - 1]`` equals ``d**t`` times the running sum of
``u[t] * d**-t``. Measuring ``t`` from the start of each block keeps those powers within the range of a double. Each
block carries forward the sums of all preceding blocks whose decay factor has not underflowed to zero.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F

from bookwright.operators.sequences import Fold, Ordering, accumulate, running_sum

# Natural logarithms of the largest scale factor used within a block and of the smallest positive double.
_MAX_EXPONENT = 500
_UNDERFLOW_EXPONENT = -745


@dataclass(frozen=True)
class EmaSpec:
    """An EMA of ``value`` with smoothing factor ``weight``, seeded with the value at ``first_step``."""

    value: Column
    weight: float
    first_step: int = 1


def with_ema(
    df: DataFrame, keys: Sequence[str], step: str, **specs: EmaSpec
) -> DataFrame:
    """Add one EMA column per spec. The ``step`` column must number each key's rows without gaps."""
    block_size = int(
        _MAX_EXPONENT / -math.log1p(-max(spec.weight for spec in specs.values()))
    )
    offset = F.col(step) % block_size

    def build_fold(spec: EmaSpec) -> Fold:
        decay = 1 - spec.weight
        lookback_blocks = math.ceil(
            _UNDERFLOW_EXPONENT / (block_size * math.log(decay))
        )

        def carry_forward(name: str, block_window: WindowSpec) -> Column:
            preceding_sums = F.collect_list(name).over(
                block_window.rowsBetween(-lookback_blocks, -1)
            )
            return F.aggregate(
                preceding_sums, F.lit(0.0), lambda acc, x: (acc + x) * decay**block_size
            )

        input_weight = F.when(F.col(step) == spec.first_step, 1.0).otherwise(
            spec.weight
        )
        return replace(
            running_sum(spec.value * input_weight * F.pow(decay, -offset)),
            inherit=carry_forward,
        )

    ordering = Ordering(keys, (step,), F.col(step) - offset)
    scaled = accumulate(
        df, ordering, **{name: build_fold(spec) for name, spec in specs.items()}
    )
    return scaled.withColumns(
        {
            name: F.col(name) * F.pow(1 - spec.weight, offset)
            for name, spec in specs.items()
        }
    )


def cascaded_ema(
    first_ema: Column, first_weight: float, second_ema: Column, second_weight: float
) -> Column:
    """Compute the EMA of an EMA from two independent EMAs of the same series.

    Applying two EMAs in sequence equals a weighted difference of the individual EMAs, which avoids a second pass.
    """
    weighted_diff = (
        second_weight * (1 - first_weight) * first_ema
        - first_weight * (1 - second_weight) * second_ema
    )
    return weighted_diff / (second_weight - first_weight)
