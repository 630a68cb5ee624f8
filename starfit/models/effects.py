"""Effect definitions and standard configurations for the additive rating model."""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql import Column
from pyspark.sql.functions import when

from starfit.operators.genres import MIN_CATEGORY_SUPPORT
from starfit.schemas import USER_MOVIE_KEY

DEFAULT_PENALTY = 4.0


@dataclass(frozen=True)
class Effect:
    """A model term with one offset per value of ``key``, estimated from that group's residuals.

    The estimate is the sum of residuals divided by ``n + penalty``, or 0 for groups with fewer than
    ``min_support`` rows. A ``damped`` effect divides the mean residual instead of the sum, which
    shrinks it to nearly 0 for large groups. ``unseen`` is the fallback for groups absent from the
    training data; if it is None, their rows get no prediction.
    """

    name: str
    key: str
    penalty: float = 0.0
    damped: bool = False
    min_support: int = 0
    unseen: float | None = None

    @property
    def column(self) -> str:
        """The name of the column that holds this effect on scored rows."""
        return f"{self.name}_effect"

    @property
    def is_coarse(self) -> bool:
        """Whether the key has low cardinality, i.e. is neither the movie id nor the user id."""
        return self.key not in USER_MOVIE_KEY

    def estimate(
        self, total: Column, n: Column, penalty: Column | None = None
    ) -> Column:
        """Estimate the effect of a group with ``n`` rows, optionally overriding the penalty."""
        numerator = total / n if self.damped else total
        value = numerator / (n + (self.penalty if penalty is None else penalty))
        return (
            when(n < self.min_support, 0.0).otherwise(value)
            if self.min_support
            else value
        )


MOVIE_EFFECT = Effect("movie", "movie_id")
USER_EFFECT = Effect("user", "user_id")
WEEKDAY_EFFECT = Effect("weekday", "day_of_week")
CATEGORY_EFFECT = Effect("category", "genres", min_support=MIN_CATEGORY_SUPPORT)


def movie_and_user_effects(penalty: float = DEFAULT_PENALTY) -> tuple[Effect, ...]:
    """Return the regularized movie and user effects."""
    return replace(MOVIE_EFFECT, penalty=penalty), replace(USER_EFFECT, penalty=penalty)


def regularized(
    penalty: float = DEFAULT_PENALTY,
    min_support: int = MIN_CATEGORY_SUPPORT,
    damped: bool = True,
    unseen_category: float | None = None,
) -> tuple[Effect, ...]:
    """Return the final model's four effects. Without ``damped``, all use the same shrinkage."""
    category = replace(CATEGORY_EFFECT, min_support=min_support, unseen=unseen_category)
    return (
        *movie_and_user_effects(penalty),
        replace(WEEKDAY_EFFECT, penalty=penalty, damped=damped),
        replace(category, penalty=penalty, damped=damped),
    )


def plain(min_support: int = MIN_CATEGORY_SUPPORT) -> tuple[Effect, ...]:
    """Return the four effects as unregularized mean residuals; unseen or rare categories get 0."""
    return regularized(0.0, min_support, damped=False, unseen_category=0.0)
