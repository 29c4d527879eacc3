"""A small neural network that predicts a masked symbol from its left and right context.

The context embeddings are concatenated and passed through one hidden layer. The output is a two-level hierarchical
softmax (Goodman, 2001) that first predicts a class and then a member. A member is either one frequent symbol or a
binary tree of rarer ones, where each internal node (fork) has its own weights. The probabilities are exact, and the
cost per example is logarithmic in the vocabulary size. Activations have one row per example, so that the examples of a
class are contiguous in memory.
"""

from __future__ import annotations

import math
from dataclasses import dataclass, replace
from functools import cached_property
from itertools import pairwise

import numpy as np

from wavetally.llm.matrices import (
    RowAccumulator,
    sum_levels_in_place,
    aligned_empty,
    aligned_copy,
    put_rows,
    tiles,
)
from wavetally.llm.ragged import RaggedArray, find_run_starts
from wavetally.llm.symbol_trees import SymbolTrees

# Padding symbol for positions before the start or after the end of a document.
BOUNDARY = 0

# Examples per tile. At this size the working arrays stay in the CPU cache and BLAS doesn't copy them.
_TILE_SIZE = 468
# Precompute indices for this many examples at once, since interleaved arithmetic would evict that code from the cache.
_PREPARED_EXAMPLES = 32_768
# An update makes several passes over its weights, so it is chunked to fit in the cache.
_WEIGHTS_PER_UPDATE = 16_000
# Softmax denominators above this value or below its reciprocal may have overflowed or lost precision.
_SAFE_TOTAL = 1e15

# Maps each layer to the distinct row indices used by a batch (None for all rows) and the gradient of those rows.
Gradients = dict[str, tuple[np.ndarray | None, np.ndarray]]


@dataclass(frozen=True)
class Architecture:
    """Network dimensions: ``reach`` context symbols per side, and a vocabulary of ``n_classes**2 + n_forks``."""

    reach: int = 2
    n_classes: int = 64
    n_embedding: int = 16
    n_hidden: int = 32
    n_forks: int = 0

    def __post_init__(self) -> None:
        if (
            self.n_embedding % 2
            or self.n_classes < 3
            or min(self.reach, self.n_embedding, self.n_hidden) < 1
        ):
            raise ValueError(
                "n_embedding must be even, n_classes at least 3, and all sizes positive"
            )
        if self.n_forks < 0:
            raise ValueError("n_forks must not be negative")

    @property
    def n_symbols(self) -> int:
        """The vocabulary size, including the boundary symbol."""
        return self.n_classes**2 + self.n_forks

    def with_symbols(self, n_symbols: int) -> Architecture:
        """Return a copy with ``n_forks`` set for a vocabulary of ``n_symbols``."""
        return replace(self, n_forks=n_symbols - self.n_classes**2)

    @property
    def shapes(self) -> dict[str, tuple[int, ...]]:
        """Weight shapes by layer. Biases are the last row of the softmax layers and the last column of the forks."""
        return {
            "embeddings": (self.n_symbols, self.n_embedding),
            "hidden": (self.n_hidden, 2 * self.reach * self.n_embedding),
            "classes": (self.n_hidden + 1, self.n_classes),
            "members": (self.n_classes, self.n_hidden + 1, self.n_classes),
            "forks": (self.n_forks, self.n_hidden + 1),
        }

    def layers(self, flat: np.ndarray) -> dict[str, np.ndarray]:
        """Split a flat parameter vector into per-layer views."""
        views, start = {}, 0
        for name, shape in self.shapes.items():
            views[name] = flat[start : start + math.prod(shape)].reshape(shape)
            start += views[name].size
        return views

    def windows(self, documents: RaggedArray) -> np.ndarray:
        """Return each symbol's context window within its document, excluding the symbol itself."""
        symbols = documents.values
        offsets = documents.offsets
        windows = np.empty((len(symbols), 2 * self.reach), np.int32)
        for distance in range(1, self.reach + 1):
            before = windows[:, self.reach - distance]
            after = windows[:, self.reach + distance - 1]
            before[distance:], after[:-distance] = (
                symbols[:-distance],
                symbols[distance:],
            )
        for depth in range(self.reach):
            long_enough = documents.lengths > depth
            windows[offsets[:-1][long_enough] + depth, : self.reach - depth] = BOUNDARY
            windows[offsets[1:][long_enough] - 1 - depth, self.reach + depth :] = (
                BOUNDARY
            )
        return windows


@dataclass(frozen=True)
class WindowNetwork:
    """A model consisting of an architecture, a flat weight vector and the symbol trees."""

    architecture: Architecture
    weights: np.ndarray
    trees: SymbolTrees | None = None

    def __post_init__(self) -> None:
        if self.architecture.n_forks != (len(self.trees.log_odds) if self.trees else 0):
            raise ValueError("The trees must have as many forks as the architecture")

    @classmethod
    def untrained(
        cls, architecture: Architecture, counts: np.ndarray, seed: int
    ) -> WindowNetwork:
        """Initialize a network whose predictions approximate the unigram distribution given by ``counts``."""
        size = sum(map(math.prod, architecture.shapes.values()))
        weights = np.random.default_rng(seed).normal(0, 0.1, size).astype(np.float32)
        layers = architecture.layers(weights)
        trees = SymbolTrees.of_counts(counts + 0.1, architecture.n_classes**2)
        root_counts = np.bincount(trees.roots, counts + 0.1).reshape(
            architecture.n_classes, -1
        )
        for softmax_weights in (layers["classes"], layers["members"]):
            # Lay out the seeded random values in output-major order.
            softmax_weights[:] = softmax_weights.reshape(
                softmax_weights.mT.shape
            ).mT.copy()
        layers["classes"][-1] = np.log(root_counts.sum(axis=1) / root_counts.sum())
        layers["members"][:, -1] = np.log(
            root_counts / root_counts.sum(axis=1, keepdims=True)
        )
        layers["forks"][:, :-1], layers["forks"][:, -1] = 0, trees.log_odds
        return cls(architecture, weights, trees)

    def log_probabilities(self, windows: np.ndarray, symbols: np.ndarray) -> np.ndarray:
        """Return the natural log-probability of each symbol given its context window."""
        log_probs = np.zeros(len(symbols), self.weights.dtype)
        order = self.by_class(symbols)
        for indices in (order[tile] for tile in tiles(len(order), _PREPARED_EXAMPLES)):
            log_probs[indices] = _BatchPass(
                self, _Batch(self, windows, symbols, indices)
            ).log_probabilities()
        return log_probs

    def gradient(self, windows: np.ndarray, symbols: np.ndarray) -> np.ndarray:
        """Return the dense gradient of the mean negative log-likelihood."""
        flat_grad = np.zeros_like(self.weights)
        layer_grads = self.architecture.layers(flat_grad)
        for name, (rows, grad) in self.slopes(windows, symbols).items():
            layer_grads[name][... if rows is None else rows] = grad
        return flat_grad

    def slopes(self, windows: np.ndarray, symbols: np.ndarray) -> Gradients:
        """Return the sparse ``gradient``, omitting the zero rows of embeddings and forks unused by the batch."""
        return _BatchPass(self, _TrainingBatch(self, windows, symbols)).slopes(
            1 / len(symbols)
        )

    @cached_property
    def layers(self) -> dict[str, np.ndarray]:
        """Views of the weights by layer."""
        return self.architecture.layers(self.weights)

    def roots(self, symbols: np.ndarray) -> np.ndarray:
        """Return the softmax output index (tree root) of each symbol."""
        return self.trees.roots.take(symbols) if self.trees else symbols

    @cached_property
    def turns(self) -> RaggedArray:
        """Each symbol's path from its tree root, as a sequence of branch decisions."""
        return (
            self.trees.turns
            if self.trees
            else RaggedArray.of_lists([()] * self.architecture.n_symbols, np.int32)
        )

    def by_class(self, symbols: np.ndarray) -> np.ndarray:
        """Return the indices that stably sort the symbols by class."""
        return np.argsort(
            (self.roots(symbols) // self.architecture.n_classes).astype(np.uint16),
            kind="stable",
        )


class _Batch:
    """Precomputed, weight-independent indices for one pass. ``order`` selects the examples, sorted by class.

    For each tile, ``runs`` holds its classes with their row slices, and ``cells`` the flat indices of its target
    logits. Tree paths are stored level by level, longest first, so each level covers a prefix of ``in_trees``.
    """

    def __init__(
        self,
        network: WindowNetwork,
        windows: np.ndarray,
        symbols: np.ndarray,
        order: np.ndarray,
    ) -> None:
        self.windows = windows.take(order, axis=0).astype(np.intp)
        self.tiles = tiles(len(order), _TILE_SIZE)
        symbols = symbols.take(order).astype(np.intp)
        self._find_outputs(network.roots(symbols), network.architecture.n_classes)
        self._find_turns(network.turns, symbols)

    def _find_outputs(self, roots: np.ndarray, n_classes: int) -> None:
        classes = roots // n_classes
        positions = np.arange(len(roots))
        tile_ids = positions // _TILE_SIZE
        row_offsets = (positions - tile_ids * _TILE_SIZE) * n_classes
        cells = row_offsets + classes, row_offsets + (roots - classes * n_classes)
        self.cells = [
            np.array([cells[0][tile], cells[1][tile] + len(roots[tile]) * n_classes])
            for tile in self.tiles
        ]
        starts = find_run_starts(classes + tile_ids)
        self.runs, bounds = [[] for _ in self.tiles], pairwise(
            [*starts.tolist(), len(roots)]
        )
        for class_id, (start, stop) in zip(
            classes.take(starts).tolist(), bounds, strict=True
        ):
            first_row = start % _TILE_SIZE
            self.runs[start // _TILE_SIZE].append(
                (class_id, slice(first_row, first_row + stop - start))
            )

    def _find_turns(self, paths: RaggedArray, symbols: np.ndarray) -> None:
        starts = paths.offsets.take(symbols)
        lengths = paths.offsets[1:].take(symbols) - starts
        self.level_sizes = sizes = (
            len(symbols) - np.bincount(lengths).cumsum()
        ).tolist()
        self.in_trees = np.argsort(-lengths.astype(np.int16), kind="stable")[: sizes[0]]
        self.owners = np.concatenate([self.in_trees[:size] for size in sizes])
        branches = paths.values.take(
            starts.take(self.owners) + np.arange(len(sizes)).repeat(sizes)
        )
        self.forks, self.signs = (branches >> 1).astype(np.intp), (
            2 * (branches & 1) - 1
        ).astype(np.float32)


class _TrainingBatch(_Batch):
    """A batch with accumulators that sum the gradients of repeated embeddings and forks."""

    def __init__(
        self, network: WindowNetwork, windows: np.ndarray, symbols: np.ndarray
    ) -> None:
        super().__init__(network, windows, symbols, network.by_class(symbols))
        self.by_embedding, self.by_fork = RowAccumulator(
            self.windows.ravel()
        ), RowAccumulator(self.forks)


class _BatchPass:
    """A tiled forward or backward pass over a batch. Member logits take one matrix product per class and tile."""

    def __init__(self, network: WindowNetwork, batch: _Batch) -> None:
        self._layers = network.layers
        self._batch = batch
        dtype = network.weights.dtype
        self._input_weights = aligned_copy(self._layers["hidden"].T)
        self._hidden = aligned_empty(
            (len(batch.windows), network.architecture.n_hidden + 1), dtype
        )
        self._odds = aligned_empty(
            (2 * _TILE_SIZE, network.architecture.n_classes), dtype
        )
        self._ones = np.ones(network.architecture.n_classes, dtype)

    def log_probabilities(self) -> np.ndarray:
        """Return the log-probability of each example's target symbol."""
        batch, (logits, totals) = self._batch, np.empty(
            (2, 2, len(self._hidden)), self._hidden.dtype
        )
        with np.errstate(over="ignore", invalid="ignore"):
            for tile, runs, targets in zip(
                batch.tiles, batch.runs, batch.cells, strict=True
            ):
                logits[:, tile], totals[:, tile] = self._softmax(
                    self._products(self._activate(tile), runs), targets
                )
        margins = np.empty(len(batch.forks), logits.dtype)
        for branches in tiles(len(margins), 2 * _TILE_SIZE):
            *_, margins[branches] = self._descend(branches)
        branch_log_probs = np.minimum(margins, 0) - np.log1p(np.exp(-np.abs(margins)))
        return (logits - np.log(totals)).sum(axis=0) + np.bincount(
            batch.owners, branch_log_probs, len(self._hidden)
        )

    def slopes(self, scale: float) -> Gradients:
        """Backpropagate a training batch, weighting each example's loss by ``scale``."""
        errors = np.empty_like(self._hidden)
        return (
            self._softmax_slopes(scale, errors)
            | self._fork_slopes(scale, errors)
            | self._input_slopes(errors)
        )

    def _inputs(self, tile: slice) -> np.ndarray:
        return (
            self._layers["embeddings"]
            .take(self._batch.windows[tile], axis=0)
            .reshape(-1, len(self._input_weights))
        )

    def _activate(self, tile: slice) -> np.ndarray:
        hidden = self._hidden[tile]
        np.matmul(self._inputs(tile), self._input_weights, hidden[:, :-1])
        # tanh(inf) = 1, which provides the constant input for the biases.
        hidden[:, -1] = np.inf
        return np.tanh(hidden, hidden)

    def _products(
        self, hidden: np.ndarray, runs: list[tuple[int, slice]]
    ) -> list[tuple[np.ndarray, ...]]:
        """Return (activations, weights, output buffer) for the class softmax, then for each run's member softmax."""
        members = self._layers["members"]
        member_out = self._odds[len(hidden) :]
        class_operands = hidden, self._layers["classes"], self._odds[: len(hidden)]
        return [class_operands] + [
            (hidden[rows], members[class_id], member_out[rows])
            for class_id, rows in runs
        ]

    def _softmax(
        self, operands: list, targets: np.ndarray, shifted: bool = False
    ) -> tuple[np.ndarray, np.ndarray]:
        """Write a tile's exponentiated logits to ``_odds``. Return target logits and denominators, a row per level."""
        for hidden, weights, scores in operands:
            hidden.dot(weights, scores)
        scores = self._odds[: targets.size]
        if shifted:
            scores -= scores.max(axis=1, keepdims=True)
        logits = scores.take(targets)
        totals = np.exp(scores, scores).dot(self._ones)
        if (
            shifted
            or 1 / _SAFE_TOTAL
            < totals.item(totals.argmin())
            <= totals.item(totals.argmax())
            < _SAFE_TOTAL
        ):
            return logits, totals.reshape(targets.shape)
        return self._softmax(operands, targets, shifted=True)

    def _descend(self, branches: slice) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the fork weights, hidden activations and log-odds of each logistic branch decision."""
        weights = self._layers["forks"].take(self._batch.forks[branches], axis=0)
        hidden = self._hidden.take(self._batch.owners[branches], axis=0)
        return (
            weights,
            hidden,
            self._batch.signs[branches] * np.einsum("ij,ij->i", weights, hidden),
        )

    def _softmax_slopes(self, scale: float, hidden_errors: np.ndarray) -> Gradients:
        """Return the gradients of both softmax layers, and write each example's row of ``hidden_errors``."""
        batch = self._batch
        classes = self._layers["classes"]
        members = self._layers["members"]
        class_grads = np.zeros_like(classes)
        member_grads = aligned_empty(members.shape, members.dtype)
        classes_t = aligned_copy(classes.T)
        unseen_classes = set(range(len(members)))
        for tile, runs, targets in zip(
            batch.tiles, batch.runs, batch.cells, strict=True
        ):
            operands = self._products(self._activate(tile), runs)
            scores = self._odds[: targets.size]
            with np.errstate(over="ignore", invalid="ignore"):
                _, totals = self._softmax(operands, targets)
            scores *= scale / totals.reshape(-1, 1)
            scores.ravel()[targets] -= scale

            (hidden, _, class_errors), tile_errors = operands[0], hidden_errors[tile]
            for (class_id, rows), (activations, weights, errors) in zip(
                runs, operands[1:], strict=True
            ):
                # BLAS is slower with a transposed operand, so copying it pays off for all but short runs.
                errors.dot(
                    weights.T.copy() if len(errors) > len(weights) else weights.T,
                    tile_errors[rows],
                )
                if class_id in unseen_classes:
                    unseen_classes.remove(class_id)
                    activations.T.dot(errors, member_grads[class_id])
                else:
                    member_grads[class_id] += activations.T.dot(errors)
            tile_errors += class_errors.dot(classes_t)
            class_grads += hidden.T.dot(class_errors)
        for class_id in unseen_classes:
            member_grads[class_id] = 0
        return {"classes": (None, class_grads), "members": (None, member_grads)}

    def _fork_slopes(self, scale: float, hidden_errors: np.ndarray) -> Gradients:
        """Return the fork gradients, and add the forks' contribution to ``hidden_errors`` in place."""
        batch, (weights, hidden, margins) = self._batch, self._descend(slice(None))
        errors = (scale / 2 * (np.tanh(margins / 2) - 1) * batch.signs)[:, None]
        sums = sum_levels_in_place(
            np.multiply(weights, errors, weights), batch.level_sizes
        )
        sums += hidden_errors.take(batch.in_trees, axis=0)
        put_rows(hidden_errors, batch.in_trees, sums)
        return {
            "forks": (
                batch.by_fork.rows,
                batch.by_fork.of(np.multiply(hidden, errors, hidden)),
            )
        }

    def _input_slopes(self, hidden_errors: np.ndarray) -> Gradients:
        batch = self._batch
        weights = self._layers["hidden"]
        grads = np.zeros_like(weights)
        input_errors = aligned_empty(
            (len(hidden_errors), weights.shape[1]), weights.dtype
        )
        for tile in batch.tiles:
            errors = np.square(self._hidden[tile])
            np.subtract(1, errors, errors)
            errors *= hidden_errors[tile]
            grads += errors[:, :-1].T @ self._inputs(tile)
            np.matmul(errors[:, :-1], weights, input_errors[tile])
        embedding_grads = batch.by_embedding.of(
            input_errors.reshape(batch.windows.size, -1)
        )
        return {
            "embeddings": (batch.by_embedding.rows, embedding_grads),
            "hidden": (None, grads),
        }


class RmsProp:
    """RMSProp optimizer, which scales each weight's step by the recent magnitude of its gradients.

    Updates are sparse: a step touches only the embeddings and forks used by its batch. Decay is applied lazily, by
    scaling up new gradients instead of decaying all earlier ones. The accumulators are rescaled periodically, long
    before they could overflow.
    """

    _DECAY = 0.99
    _FLOOR = 1e-12
    _STEPS_PER_RESCALING = 1000

    def __init__(self, network: WindowNetwork, learning_rate: float) -> None:
        self.network = replace(network, weights=aligned_copy(network.weights))
        self._learning_rate = learning_rate
        self._squares = network.architecture.layers(
            aligned_copy(np.zeros_like(network.weights))
        )
        self._n_steps, self._fading = 0, 1.0

    def step(self, windows: np.ndarray, symbols: np.ndarray) -> None:
        """Run one optimization step on a batch."""
        self._learn(_TrainingBatch(self.network, windows, symbols))

    def steps(
        self,
        windows: np.ndarray,
        symbols: np.ndarray,
        order: np.ndarray,
        batch_size: int,
    ) -> None:
        """Train on the examples in the given ``order``, with one ``step`` per ``batch_size`` examples."""
        batch_indices = [order[tile] for tile in tiles(len(order), batch_size)]
        for group in tiles(
            len(batch_indices), math.ceil(_PREPARED_EXAMPLES / batch_size)
        ):
            minibatches = [
                (windows.take(indices, axis=0), symbols.take(indices))
                for indices in batch_indices[group]
            ]
            for batch in [
                _TrainingBatch(self.network, *minibatch) for minibatch in minibatches
            ]:
                self._learn(batch)

    def _learn(self, batch: _TrainingBatch) -> None:
        self._n_steps += 1
        self._fading *= self._DECAY
        scale = 1 / (len(batch.windows) * math.sqrt(self._fading))
        for name, (rows, grad) in _BatchPass(self.network, batch).slopes(scale).items():
            weights = self.network.layers[name]
            squares = self._squares[name]
            for tile in tiles(
                len(grad), math.ceil(_WEIGHTS_PER_UPDATE / math.prod(grad.shape[1:]))
            ):
                if rows is None:
                    self._descend(weights[tile], squares[tile], grad[tile])
                    continue
                used_rows = rows[tile]
                used_weights = weights.take(used_rows, axis=0)
                used_squares = squares.take(used_rows, axis=0)
                self._descend(used_weights, used_squares, grad[tile])
                put_rows(weights, used_rows, used_weights)
                put_rows(squares, used_rows, used_squares)
        if self._n_steps % self._STEPS_PER_RESCALING == 0:
            self._rescale()

    @property
    def _floor(self) -> float:
        """The epsilon accumulated since the last rescaling. It applies to every weight, whether updated or not."""
        return self._FLOOR * (1 / self._fading - 1) / (1 - self._DECAY)

    def _descend(
        self, weights: np.ndarray, squares: np.ndarray, grad: np.ndarray
    ) -> None:
        effective_steps = (1 - self._DECAY**self._n_steps) / (1 - self._DECAY)
        buffer = np.square(grad)
        squares += buffer
        grad /= np.sqrt(np.add(squares, self._floor, buffer), buffer)
        grad *= self._learning_rate * math.sqrt(effective_steps)
        weights -= grad

    def _rescale(self) -> None:
        for squares in self._squares.values():
            # The epsilon also keeps the accumulators of unused weights from decaying into slow subnormal numbers.
            squares += self._floor
            squares *= self._fading
        self._fading = 1.0
