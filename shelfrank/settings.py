"""Settings for retrieval, training and ranking."""

from __future__ import annotations

from dataclasses import dataclass

VECTOR_SIZE = 64
TARGET_RECALL = 0.97
MIN_RATINGS = 5
SPOT_CHECK_USERS = 500
COLD_START_MODES = ("drop", "zero")


@dataclass(frozen=True)
class AlsSettings:
    """ALS hyperparameters and the cold-start strategy for ranking pairs the model cannot score.

    ``cold_start`` is ``"drop"`` to exclude such pairs, or ``"zero"`` to keep them with score 0.
    ``blocks`` sets the training parallelism and also affects the random initialization. By default
    it scales with the number of ratings; increase it to fully utilize a large cluster.
    """

    rank: int = 10
    iterations: int = 10
    regularization: float = 0.1
    seed: int = 42
    cold_start: str = "drop"
    blocks: int | None = None

    def __post_init__(self) -> None:
        if self.cold_start not in COLD_START_MODES:
            raise ValueError(
                f"cold_start must be one of {COLD_START_MODES}: {self.cold_start!r}"
            )


@dataclass(frozen=True)
class RankingSettings:
    """Candidate and result limits for a search, and the weights of its semantic and ALS scores.

    A ``recall`` below 1 enables approximate search, which is far cheaper on a very large catalog.
    """

    candidates: int = 100
    results: int = 20
    semantic_weight: float = 0.7
    als_weight: float = 0.3
    recall: float = 1.0

    def __post_init__(self) -> None:
        if min(self.candidates, self.results) < 1:
            raise ValueError("candidates and results must be at least 1")
