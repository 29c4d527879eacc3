"""Score documents by masked pseudo-likelihood (Besag, 1975; Salazar et al., 2020).

A network trained on the corpus predicts each token from its left and right context. A document's score is the sum of
these conditional log-probabilities.
"""

from __future__ import annotations

from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wavetally.llm.documents import doc_id, text_or_empty
from wavetally.llm.lexicon import Lexicon, build_lexicon
from wavetally.llm.ragged import RaggedArray
from wavetally.llm.slicing import iter_batch_slices
from wavetally.llm.window_network import Architecture, RmsProp, WindowNetwork
from wavetally.session import materialize, ensure_parallelism
from wavetally.tasks import Batches, map_batches

_WEIGHTS_PER_ROW = 512
_TOKENS_PER_WEIGHT = 4
_UPDATE_SCHEMA = "start long, n_tokens long, weights binary"
_SCORE_SCHEMA = (
    "doc_id long, n_tokens long, pseudo_log_likelihood double, unlisted array<long>"
)


@dataclass(frozen=True)
class MaskedLanguageModel:
    """A lexicon of the most frequent words, counts of out-of-vocabulary (OOV) words, and a network over the symbols."""

    lexicon: Lexicon
    unlisted_counts: DataFrame
    network: WindowNetwork


@dataclass(frozen=True)
class LocalSgdTrainer:
    """Trains on every token in the corpus using local SGD with weight averaging (McDonald, Hall and Mann, 2010).

    Each epoch is split into ``averagings`` rounds, each using its own random shard of the documents. In a round, every
    task trains a replica of the network on its documents, and the replicas are averaged, weighted by token count. The
    model therefore depends on the partitioning, but only in the same way that it depends on the seed.

    The ``architecture`` is expanded until words with dedicated symbols account for ``covered_share`` of the tokens.
    Words that occur fewer than ``min_count`` times provide too little training data and don't expand it.
    """

    architecture: Architecture = Architecture()
    max_listed_words: int = 1_000_000
    epochs: int = 1
    averagings: int = 3
    batch_size: int = 2048
    learning_rate: float = 0.01
    seed: int = 0
    covered_share: float = 0.9
    min_count: int = 100

    def fit(self, docs: DataFrame) -> MaskedLanguageModel:
        """Train on all texts. Null and empty texts have no effect, and empty input leaves the network untrained."""
        texts = ensure_parallelism(docs.select(text_or_empty()))
        lexicon, oov_counts = build_lexicon(
            texts,
            self.architecture.n_symbols,
            self.max_listed_words,
            self.covered_share,
            self.min_count,
        )
        architecture = self.architecture.with_symbols(len(lexicon.symbol_counts))
        network = WindowNetwork.untrained(
            architecture, lexicon.symbol_counts, self.seed
        )
        broadcast_lexicon = docs.sparkSession.sparkContext.broadcast(lexicon)
        # Each replica's full weights are shuffled, so use more than one per core only if each has enough training data.
        n_replicas = int(
            lexicon.symbol_counts.sum()
            / self.averagings
            / (_TOKENS_PER_WEIGHT * len(network.weights))
        )
        texts = texts.coalesce(
            max(n_replicas, docs.sparkSession.sparkContext.defaultParallelism)
        )
        n_rounds = self.epochs * self.averagings
        for round_index in range(n_rounds):
            epoch, shard = divmod(round_index, self.averagings)
            in_shard = (
                F.pmod(
                    F.xxhash64(F.lit(self.seed + epoch), "text"), F.lit(self.averagings)
                )
                == shard
            )
            trainer = replace(
                self,
                learning_rate=self.learning_rate * (1 - round_index / n_rounds),
                seed=self.seed + round_index,
            )
            updates = map_batches(
                texts.where(in_shard),
                partial(trainer._train, broadcast_lexicon, network),
                _UPDATE_SCHEMA,
            )
            network = replace(
                network, weights=_average_weights(updates, network.weights)
            )
        broadcast_lexicon.unpersist()
        return MaskedLanguageModel(lexicon, oov_counts, network)

    def _train(
        self, lexicon: Broadcast[Lexicon], network: WindowNetwork, batches: Batches
    ) -> Batches:
        optimizer = RmsProp(network, self.learning_rate)
        rng = np.random.default_rng(self.seed)
        n_tokens = 0
        for batch in iter_batch_slices(batches):
            symbols, *_ = lexicon.value.encode(batch["text"])
            windows = self.architecture.windows(symbols)
            order = rng.permutation(len(symbols.values))
            optimizer.steps(windows, symbols.values, order, self.batch_size)
            n_tokens += len(order)
        if n_tokens:
            starts = np.arange(0, len(network.weights), _WEIGHTS_PER_ROW)
            weights = RaggedArray(
                optimizer.network.weights, np.append(starts, len(network.weights))
            ).to_binary(np.float32)
            yield pa.record_batch(
                {
                    "start": starts,
                    "n_tokens": np.full(len(starts), n_tokens),
                    "weights": weights,
                }
            )


def score_documents(docs: DataFrame, model: MaskedLanguageModel) -> DataFrame:
    """Return ``doc_id``, ``n_tokens``, ``pseudo_log_likelihood`` and ``pseudo_perplexity`` for each row.

    Scores use natural logarithms. Perplexity is the exponential of the mean loss per token, so it is comparable across
    document lengths; lower means more predictable. A null or blank text has no tokens, a log-likelihood of 0 and a null
    perplexity. Rows with null or duplicate ids are preserved. Other columns are ignored.

    Every word is scored using its exact count: in-vocabulary words from the broadcast lexicon, OOV words via a join.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(
        (model.lexicon, model.network)
    )
    texts = ensure_parallelism(docs.select(doc_id(), text_or_empty()))
    scores = _add_log_counts(
        map_batches(texts, partial(_score, broadcast_model), _SCORE_SCHEMA),
        model.unlisted_counts,
    )
    return scores.withColumn(
        "pseudo_perplexity", F.exp(-F.try_divide("pseudo_log_likelihood", "n_tokens"))
    )


def _score(
    model: Broadcast[tuple[Lexicon, WindowNetwork]], batches: Batches
) -> Batches:
    lexicon, network = model.value
    for batch in iter_batch_slices(batches):
        symbols, log_probabilities, oov_keys = lexicon.encode(batch["text"])
        log_probabilities += network.log_probabilities(
            network.architecture.windows(symbols), symbols.values
        )
        log_likelihoods = RaggedArray(log_probabilities, symbols.offsets).sums(
            np.float64
        )
        scores = {
            "doc_id": batch["doc_id"],
            "n_tokens": symbols.lengths,
            "pseudo_log_likelihood": log_likelihoods,
        }
        yield pa.record_batch({**scores, "unlisted": oov_keys.to_list_column()})


def _add_log_counts(scores: DataFrame, oov_counts: DataFrame) -> DataFrame:
    """Add the log count of each OOV word in ``unlisted``, correcting scores that assumed a corpus count of 1."""
    # Ids may not be unique, so add a surrogate key. The checkpoint ensures that both consumers see the same keys.
    keyed_scores = materialize(
        scores.withColumn("row", F.monotonically_increasing_id())
    )
    # Skip counts of 1, whose log is 0. Rebalancing lets AQE split the skewed partitions caused by hot words.
    repeated_words = oov_counts.where("n > 1").hint("rebalance")
    oov_tokens = keyed_scores.select("row", F.explode("unlisted").alias("key"))
    corrections = (
        oov_tokens.join(repeated_words, "key")
        .groupBy("row")
        .agg(F.sum(F.log("n")).alias("gain"))
    )
    total = F.col("pseudo_log_likelihood") + F.coalesce("gain", F.lit(0.0))
    return keyed_scores.join(corrections, "row", "left").select(
        "doc_id", "n_tokens", total.alias("pseudo_log_likelihood")
    )


def _average_weights(updates: DataFrame, previous_weights: np.ndarray) -> np.ndarray:
    """Average each chunk of weights in a single task, so that the driver collects only one copy of the network."""
    means = map_batches(
        updates.repartition("start"), _average_weight_chunks, _UPDATE_SCHEMA
    ).toArrow()
    weights = previous_weights.copy()
    for start, chunk in zip(
        means["start"].to_pylist(), means["weights"].to_pylist(), strict=True
    ):
        weights[start : start + _WEIGHTS_PER_ROW] = np.frombuffer(chunk, np.float32)
    return weights


def _average_weight_chunks(batches: Batches) -> Batches:
    sums: dict[int, tuple[int, np.ndarray]] = {}
    for batch in batches:
        for start, n_tokens, chunk in zip(*batch.to_pydict().values(), strict=True):
            count, total = sums.get(start, (0, 0.0))
            sums[start] = count + n_tokens, total + n_tokens * np.frombuffer(
                chunk, np.float32
            ).astype(np.float64)
    if sums:
        means = [
            (total / count).astype(np.float32).tobytes()
            for count, total in sums.values()
        ]
        yield pa.record_batch(
            {
                "start": list(sums),
                "n_tokens": [n for n, _ in sums.values()],
                "weights": means,
            }
        )
