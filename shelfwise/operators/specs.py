"""Hyperparameters of the matrix factorisation models."""

from dataclasses import dataclass


@dataclass(frozen=True)
class ModelSpec:
    """Hyperparameters of one model. The L2 penalty is scaled by each vector's number of ratings.

    A non-zero ``confidence`` trains on implicit feedback, weighting each observed user-book pair
    by that much more than an unobserved one. Otherwise the model fits the explicit rating values.
    """

    name: str
    rank: int
    penalty: float
    iterations: int = 15
    confidence: float = 0.0


# The two production models. Their names are historical: both are plain matrix factorisations.
HIGH_RANK = ModelSpec("ubcf", rank=50, penalty=0.01)
LOW_RANK = ModelSpec("ibcf", rank=20, penalty=0.1)
MODELS = (HIGH_RANK, LOW_RANK)
IMPLICIT = ModelSpec("implicit", rank=16, penalty=0.1, iterations=10, confidence=5.0)
