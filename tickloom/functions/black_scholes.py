"""Black-Scholes column expressions for European options, assuming no interest or dividends.

*Deviation* means total volatility: the volatility times the square root of the time to expiry in years.
"""

from functools import reduce
from math import pi, sqrt

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_repeat,
    exp,
    greatest,
    lit,
    log,
    when,
)

from tickloom.functions.arrays import bind

# Coefficients of Hart's (1968) rational approximation of the normal tail over exp(-x * x / 2), highest power first.
_TAIL_NUMERATOR = (
    0.0352624965998911,
    0.700383064443688,
    6.37396220353165,
    33.912866078383,
    112.079291497871,
    221.213596169931,
    220.206867912376,
)
_TAIL_DENOMINATOR = (
    0.0883883476483184,
    1.75566716318264,
    16.064177579207,
    86.7807322029461,
    296.564248779674,
    637.333633378831,
    793.826512519948,
    440.413735824752,
)

_SQRT_TWO_PI = sqrt(2 * pi)
_MAX_ITERATIONS = 40
# Convergence is quadratic: the remaining error is roughly the square of the last step.
_STEP_TOLERANCE = 1e-6


def normal_cdf(value: Column) -> Column:
    """Return the standard normal CDF, accurate to eight significant digits even in the far tail."""

    def approximate_cdf(x: Column, abs_x: Column) -> Column:
        def evaluate_polynomial(coefficients: tuple[float, ...]) -> Column:
            return reduce(
                lambda acc, coefficient: acc * abs_x + coefficient, coefficients
            )

        tail = (
            exp(-x * x / 2)
            * evaluate_polynomial(_TAIL_NUMERATOR)
            / evaluate_polynomial(_TAIL_DENOMINATOR)
        )
        return (x > 0).cast("double") + when(x > 0, -1.0).otherwise(1.0) * tail

    return bind(value, lambda x: approximate_cdf(x, F.abs(x)))


def implied_deviation(time_value: Column, moneyness: Column) -> Column:
    """Solve for the deviation at which a call or put is priced ``time_value`` above its intrinsic value.

    ``moneyness`` is ``abs(log(spot / strike))``. The time value is normalized by ``sqrt(spot * strike)`` and
    lies strictly between 0 and ``exp(-moneyness / 2)``. Its logarithm is concave in the deviation, so
    Newton's method converges from a lower bound without overshooting, in about five iterations.
    """

    def newton_step(deviation: Column) -> Column:
        d_mid = -moneyness / deviation
        weight = exp(moneyness / 2)
        model_price = (
            normal_cdf(d_mid + deviation / 2) / weight
            - normal_cdf(d_mid - deviation / 2) * weight
        )
        vega = exp(-d_mid * d_mid / 2 - deviation * deviation / 8) / _SQRT_TWO_PI
        return bind(model_price, lambda price: log(time_value / price) * price / vega)

    def iterate(estimates: Column, _: Column) -> Column:
        previous, current = estimates[0], estimates[1]
        return when(
            current - previous > current * _STEP_TOLERANCE,
            array(current, current + newton_step(current)),
        ).otherwise(estimates)

    lower_bound = greatest(
        moneyness / F.sqrt(-2 * log(time_value)), time_value * _SQRT_TWO_PI
    )
    return aggregate(
        array_repeat(lit(0), _MAX_ITERATIONS), array(lit(0.0), lower_bound), iterate
    )[1]
