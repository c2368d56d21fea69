"""Hyperparameters for alternating least squares (ALS)."""

from dataclasses import dataclass

from cartweave.functions.numbers import DEFAULT_SEED


@dataclass(frozen=True)
class AlsSettings:
    """ALS hyperparameters.

    ``penalty`` is the L2 regularization weight, applied to both factor vectors once per rating.

    With ``implicit``, a rating is a count of positive feedback: the pair is fitted to 1 with a
    confidence of ``1 + alpha * rating``, and every unobserved pair to 0 with a confidence of 1
    (Hu, Koren and Volinsky, 2008).
    """

    rank: int = 10
    iterations: int = 10
    penalty: float = 0.1
    implicit: bool = False
    alpha: float = 1.0
    seed: int = DEFAULT_SEED

    def __post_init__(self) -> None:
        if self.rank < 1 or self.iterations < 1 or self.penalty <= 0:
            raise ValueError("rank, iterations and penalty must be positive")


DEFAULT_SETTINGS = AlsSettings()
