"""A small character-level convolutional network in numpy that tells secrets from other tokens."""

from __future__ import annotations

import zlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Characters that the network sees before, of and after a candidate.
BEFORE, INSIDE, AFTER = 24, 40, 8
LENGTH = BEFORE + INSIDE + AFTER
SYMBOLS, EMBEDDING, WIDTH, FILTERS = 128, 8, 5, 16
#: Windows that are scored together.
AT_ONCE = 1024
#: Passes over the examples, and after how many of them the tasks' weights are averaged.
EPOCHS, EPOCHS_APART = 12, 3
#: Held-out scores are counted in steps of this size, up to a limit where all are equally certain.
SCORE_STEP, MAX_SCORE = 0.01, 100.0
#: The parts of the window that are pooled on their own.
REGIONS = (slice(0, BEFORE), slice(BEFORE, BEFORE + INSIDE - WIDTH + 1), slice(BEFORE + INSIDE - WIDTH + 1, None))


def place(before: str, candidate: str, after: str) -> str:
    """What the network reads: fixed places for a candidate and the text around it.

    A candidate longer than its place keeps its first and last halves.
    """
    if len(candidate) > INSIDE:
        candidate = candidate[: INSIDE // 2] + candidate[-(INSIDE // 2) :]
    return before.rjust(BEFORE, "\0") + candidate.ljust(INSIDE, "\0") + after.ljust(AFTER, "\0")


def window(text: str, start: int, end: int) -> str:
    """What the network reads of text[start:end]."""
    return place(text[max(0, start - BEFORE) : start], text[start:end], text[end : end + AFTER])


def _codes(windows: list[str]) -> np.ndarray:
    """Character codes of equally long windows; all characters beyond ASCII share the last code."""
    flat = np.frombuffer("".join(windows).encode("utf-32-le"), np.uint32)
    return np.minimum(flat, SYMBOLS - 1).astype(np.int64).reshape(len(windows), LENGTH)


def is_held_out(shown: str) -> bool:
    """True for a third of the candidates, whatever text is around them or punctuation at their ends."""
    candidate = shown[BEFORE : BEFORE + INSIDE].strip("\0+/_.=-")
    return zlib.crc32(candidate.encode()) % 3 == 2


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -40, 40)))


@dataclass
class SecretModel:
    """Trained weights, the calibration of their scores and the probability that makes a finding."""

    weights: dict[str, np.ndarray]
    scale: float = 1.0
    shift: float = 0.0
    threshold: float = 0.5

    def _forward(self, codes: np.ndarray) -> tuple[np.ndarray, ...]:
        w = self.weights
        embedded = w["embedding"][codes]
        patches = np.lib.stride_tricks.sliding_window_view(embedded, WIDTH, axis=1)
        patches = np.ascontiguousarray(patches).reshape(len(codes), LENGTH - WIDTH + 1, -1)
        hidden = np.maximum(patches @ w["filters"] + w["bias"], 0)
        peaks = [hidden[:, region].argmax(axis=1) + (region.start or 0) for region in REGIONS]
        pooled = np.concatenate([np.take_along_axis(hidden, p[:, None], axis=1)[:, 0] for p in peaks], axis=1)
        return patches, peaks, pooled, pooled @ w["out"] + w["out_bias"]

    def probabilities(self, windows: list[str]) -> np.ndarray:
        """The calibrated probability that each window shows a secret."""
        if not windows:
            return np.zeros(0)
        return np.concatenate(
            [
                _sigmoid(self.scale * self._scores(_codes(windows[start : start + AT_ONCE])) + self.shift)
                for start in range(0, len(windows), AT_ONCE)
            ]
        )

    @cached_property
    def _responses(self) -> np.ndarray:
        """What each symbol adds to every filter at each place below it."""
        filters = self.weights["filters"].reshape(EMBEDDING, WIDTH, FILTERS)
        return np.einsum("se,ekf->ksf", self.weights["embedding"], filters).astype(np.float32)

    def _scores(self, codes: np.ndarray) -> np.ndarray:
        """The last value of ``_forward``, from sums of responses instead of products."""
        hidden = self._responses[0].take(codes[:, : LENGTH - WIDTH + 1], axis=0)
        for k in range(1, WIDTH):
            hidden += self._responses[k].take(codes[:, k : LENGTH - WIDTH + 1 + k], axis=0)
        peaks = np.concatenate([hidden[:, region].max(axis=1) for region in REGIONS], axis=1)
        pooled = np.maximum(peaks + np.tile(self.weights["bias"], len(REGIONS)), 0)
        return pooled @ self.weights["out"] + self.weights["out_bias"]


def _first_weights(rng: np.random.Generator) -> dict[str, np.ndarray]:
    return {
        "embedding": rng.normal(0, 0.3, (SYMBOLS, EMBEDDING)),
        "filters": rng.normal(0, 0.15, (EMBEDDING * WIDTH, FILTERS)),
        "bias": np.zeros(FILTERS),
        "out": rng.normal(0, 0.1, FILTERS * len(REGIONS)),
        "out_bias": np.zeros(()),
    }


def _fit_weights(
    codes: np.ndarray, labels: np.ndarray, epochs: int, rng: np.random.Generator, weights: dict[str, np.ndarray] | None = None
) -> SecretModel:
    """Minimise the log loss by Adam over shuffled batches, from the given weights or random ones."""
    model = SecretModel(dict(weights or _first_weights(rng)))
    moments = {k: (np.zeros_like(v), np.zeros_like(v)) for k, v in model.weights.items()}
    step = 0
    for _ in range(epochs):
        for batch in np.array_split(rng.permutation(len(codes)), max(1, len(codes) // 64)):
            x, y = codes[batch], labels[batch]
            patches, peaks, pooled, score = model._forward(x)
            error = (_sigmoid(score) - y) / len(batch)
            back = (error[:, None] * model.weights["out"]) * (pooled > 0)
            at = np.concatenate(peaks, axis=1)  # the patch that each pooled value came from
            rows = np.arange(len(batch))[:, None]
            chosen = patches[rows, at]
            by_filter = np.tile(np.arange(FILTERS), len(REGIONS))
            filters = np.einsum("bp,bpk->pk", back, chosen).reshape(len(REGIONS), FILTERS, -1).sum(axis=0)
            to_patch = (back[:, :, None] * model.weights["filters"].T[by_filter]).reshape(len(batch), -1, EMBEDDING, WIDTH)
            symbols = x[rows[..., None], at[..., None] + np.arange(WIDTH)]
            cells = symbols[:, :, None] + SYMBOLS * np.arange(EMBEDDING)[:, None]
            embedding = np.bincount(cells.ravel(), to_patch.ravel(), SYMBOLS * EMBEDDING).reshape(EMBEDDING, SYMBOLS).T
            gradients = {
                "embedding": embedding,
                "filters": filters.T,
                "bias": np.bincount(by_filter, back.sum(axis=0), FILTERS),
                "out": pooled.T @ error,
                "out_bias": error.sum(),
            }
            step += 1
            for name, gradient in gradients.items():
                mean, square = moments[name]
                mean += 0.1 * (gradient - mean)
                square += 0.001 * (gradient**2 - square)
                rate = 0.01 * np.sqrt(1 - 0.999**step) / (1 - 0.9**step)
                model.weights[name] = model.weights[name] - rate * mean / (np.sqrt(square) + 1e-8)
    return model


def _calibrate(model: SecretModel, scores: np.ndarray, truth: np.ndarray, uses: np.ndarray, min_recall: float) -> SecretModel:
    """Fit the model's probabilities and threshold to held-out scores, each of which counts ``uses`` times.

    The scores are calibrated by a logistic fit, and the threshold is the highest one that still finds
    ``min_recall`` of the secrets.
    """
    # Smoothed targets keep the calibration finite when the labels are separable.
    positive, negative = uses[truth == 1].sum(), uses[truth == 0].sum()
    target = np.where(truth == 1, (positive + 1) / (positive + 2), 1 / (negative + 2))
    design = np.stack([scores, np.ones_like(scores)], axis=1)
    beta = np.zeros(2)
    for _ in range(30):
        p = _sigmoid(design @ beta)
        curvature = (design * (uses * p * (1 - p))[:, None]).T @ design + 1e-6 * np.eye(2)
        beta -= np.linalg.solve(curvature, design.T @ (uses * (p - target)) + 1e-6 * beta)
    model.scale, model.shift = float(beta[0]), float(beta[1])
    chances = _sigmoid(design @ beta)[truth == 1]
    order = np.argsort(chances)
    below = np.cumsum(uses[truth == 1][order])
    model.threshold = float(chances[order][np.searchsorted(below, int((1 - min_recall) * positive), side="right")])
    return model


def train(windows: list[str], labels: list[int], min_recall: float = 0.98, epochs: int = EPOCHS) -> SecretModel | None:
    """Learn from labelled windows in memory; None when there are too few of either label.

    A third of the candidates is held out, each with all its windows, for calibration and threshold.
    """
    y = np.array(labels, float)
    held_out = np.array([is_held_out(shown) for shown in windows], bool)
    if min(y[held_out].sum(), (1 - y[held_out]).sum()) < 5:
        return None
    codes = _codes(windows)
    model = _fit_weights(codes[~held_out], y[~held_out], epochs, np.random.default_rng(7))
    scores, truth = model._forward(codes[held_out])[3], y[held_out]
    return _calibrate(model, scores, truth, np.ones(len(truth)), min_recall)


def _fit_parts(examples: DataFrame, weights: dict[str, np.ndarray], done: int) -> dict[str, np.ndarray]:
    """The mean of what the parts make of the weights in the next passes over their examples."""

    def fit(key: tuple, part: pd.DataFrame) -> pd.DataFrame:
        part = part.sort_values(["shown", "secret"])
        rng = np.random.default_rng([7, done, int(key[0])])
        model = _fit_weights(_codes(part["shown"].tolist()), part["secret"].to_numpy(float), EPOCHS_APART, rng, weights)
        values = np.concatenate([value.ravel() for value in model.weights.values()])
        return pd.DataFrame({"place": np.arange(len(values)), "value": values})

    # Decimals have the same sum in any order.
    mean = F.avg(F.col("value").cast("decimal(24,12)")).cast("double").alias("value")
    fitted = examples.groupBy("part").applyInPandas(fit, "place bigint, value double").groupBy("place").agg(mean)
    values = fitted.toPandas().sort_values("place")["value"].to_numpy()
    parts = np.split(values, np.cumsum([value.size for value in weights.values()])[:-1])
    return {name: part.reshape(weights[name].shape) for name, part in zip(weights, parts)}


def train_on_table(examples: DataFrame, min_recall: float = 0.98) -> SecretModel | None:
    """Learn from a table of labelled windows: (part, shown, secret, held_out); None when there are too few.

    Each part must fit into one task.  The tasks start from the same weights, learn from their parts and
    are averaged, and the mean is where all of them go on.  Every window that is not held out is learned
    from, and all that are held out decide on calibration and threshold.
    """
    learned = examples.where("not held_out")
    if learned.isEmpty():
        return None
    weights = _first_weights(np.random.default_rng(7))
    for done in range(0, EPOCHS, EPOCHS_APART):
        weights = _fit_parts(learned, weights, done)
    model = SecretModel(weights)

    def score(tables: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for table in tables:
            if len(table):
                scores = np.clip(model._scores(_codes(table["shown"].tolist())), -MAX_SCORE, MAX_SCORE)
                yield pd.DataFrame({"step": np.floor(scores / SCORE_STEP).astype(np.int64), "secret": table["secret"]})

    scored = examples.where("held_out").select("shown", "secret").mapInPandas(score, "step bigint, secret boolean")
    counts = scored.groupBy("step", "secret").count().toPandas().sort_values(["step", "secret"])
    truth, uses = counts["secret"].to_numpy(float), counts["count"].to_numpy(float)
    if min(uses[truth == 1].sum(), uses[truth == 0].sum()) < 5:
        return None
    return _calibrate(model, counts["step"].to_numpy(float) * SCORE_STEP, truth, uses, min_recall)
