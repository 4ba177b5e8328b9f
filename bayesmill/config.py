"""Run parameters shared by the experiment jobs."""

from __future__ import annotations

from dataclasses import dataclass, field, replace

# Hash sizes compared by the classic experiment.
DEFAULT_SIZES: tuple[int, ...] = (100, 300, 1000, 3000, 10000)
DEFAULT_ROOT = "mailcorpus/bare"
DEFAULT_STOP_LIST = "short"
DEFAULT_TEST_FOLD = "part1"
# Substring of a file's base name that marks it as spam.
SPAM_MARKER = "spmsg"


def clean_sizes(sizes) -> tuple[int, ...]:
    """Distinct hash sizes in ascending order; sizes below 1 are rejected."""
    out = sorted({int(s) for s in sizes})
    bad = [s for s in out if s < 1]
    if bad:
        raise ValueError(f"hash sizes must be at least 1, got {bad}")
    return tuple(out)


@dataclass(frozen=True)
class ExperimentConfig:
    """One experiment configuration.

    root        folder whose immediate sub-folders are the folds
    stop_list   name of a stop-word list, or None for no stop words
    test_fold   fold set aside before any training, named by value
    sizes       hash sizes (bucket counts)
    signed      term-length signed hashing instead of plain bucket sums
    refit       score the test fold with a model trained on all non-test folds
                instead of the last lap's model
    smoothing   additive smoothing of the Naive Bayes estimates
    marker      substring of a base name that marks spam
    """

    root: str = DEFAULT_ROOT
    stop_list: str | None = DEFAULT_STOP_LIST
    test_fold: str = DEFAULT_TEST_FOLD
    sizes: tuple[int, ...] = field(default=DEFAULT_SIZES)
    signed: bool = True
    refit: bool = False
    smoothing: float = 1.0
    marker: str = SPAM_MARKER

    def __post_init__(self):
        object.__setattr__(self, "sizes", clean_sizes(self.sizes))

    def with_(self, **changes) -> "ExperimentConfig":
        return replace(self, **changes)
