"""Data-parallel training of the rating network.

MLlib has no neural regressor. Here the examples are randomly partitioned, once, into rounds of logical shards. In
each round every shard runs mini-batch Adam from the shared state, and the results are averaged, weighted by row
count, into the next shared state (local SGD: Zinkevich et al. 2010, McMahan et al. 2017). Only the state is
shuffled, a few megabytes per shard. It stays on the executors between rounds and is collected to the driver once
per epoch. Every example is used in every epoch. The weights depend only on the examples and the settings, not on
the number of cores.
"""

import logging
from collections.abc import Iterator
from dataclasses import dataclass, replace
from itertools import accumulate, batched, groupby, pairwise
from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratingflow.functions.numbers import is_finite, shuffle_key
from ratingflow.models.features import INPUT_COLUMNS
from ratingflow.models.inputs import InputLayout, SparseInputs, dense_inputs
from ratingflow.models.network import HIDDEN_UNITS, MAX_RATING, Network
from ratingflow.session import temporary_defaults
from ratingflow.sources.scratch import materialize

log = logging.getLogger(__name__)

_ADAM_DECAYS, _ADAM_EPSILON = (0.9, 0.999), 1e-8
# Moments below these floors are too small to affect a weight and are periodically flushed to zero. Otherwise they
# decay into subnormals, which are many times slower to process. From a floor, that takes longer than one flush interval.
_MOMENT_FLOORS = (1e-28, 1e-34)
_STEPS_PER_CLEARING = 64
# Sized so that a chunk of weights, with its moments and gradients, fits in a core's cache.
_WEIGHTS_PER_CHUNK = 32_768
_ROWS_PER_GATHER = 2048
_PARTIAL_SCHEMA = "shard int, loss_before double, rows bigint, loss double, steps double, state binary"
_ROUNDS_PER_JOB = 8
# The shuffle files hold intermediate states that are not needed once the job finishes.
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


@dataclass(frozen=True)
class TrainingSettings:
    """Network architecture and training hyperparameters.

    :param shards: number of network replicas trained in parallel. More shards can use more cores.
    :param batch_size: maximum rows per optimizer step on one shard. Larger batches are faster on large datasets.
    :param vector_dropout: fraction of rows in which a vector is masked, so that the network learns
        to handle unknown users and businesses (Volkovs et al., "DropoutNet", 2017).
    :param max_shard_rows: the averaging interval: approximate maximum rows that a shard trains on per round.
    :param fan_in: maximum number of states summed at one node of the tree aggregation.
    """

    hidden: tuple[int, int] = HIDDEN_UNITS
    epochs: int = 20
    learning_rate: float = 0.001
    shards: int = 8
    batch_size: int = 64
    seed: int = 42
    vector_dropout: float = 0.0
    max_shard_rows: int = 65_536
    fan_in: int = 32


@dataclass(frozen=True)
class EpochResult:
    """The network after an epoch and the epoch's mean loss per row (``None`` if there are no examples)."""

    network: Network
    train_mse: float | None


@dataclass(frozen=True)
class TrainingResult:
    """The result of a training run: example count, mean stars and per-epoch results.

    ``n_non_finite`` counts the non-finite input values, which were replaced with 0.
    """

    n_examples: int
    mean_stars: float | None
    epochs: list[EpochResult]
    n_non_finite: int = 0

    @property
    def network(self) -> Network:
        """The final network."""
        return self.epochs[-1].network


def train_network(
    examples: DataFrame,
    row_key: str,
    layout: InputLayout,
    settings: TrainingSettings = TrainingSettings(),
) -> TrainingResult:
    """Fit a network to ``stars`` on all rows, which must have the columns that ``FeatureSet.attach`` adds.

    The examples are read twice, so materialize them first if they are expensive to compute.
    """
    examples = examples.select(
        shuffle_key(row_key, settings.seed).alias("draw"), *INPUT_COLUMNS, "stars"
    )
    non_finite = F.size(F.filter("dense", lambda value: ~is_finite(value)))
    n_examples, mean, n_non_finite = examples.agg(
        F.count("*"), F.avg("stars"), F.sum(non_finite)
    ).first()
    network = Network.untrained(
        layout, settings.hidden, MAX_RATING / 2 if mean is None else mean, settings.seed
    )
    if not n_examples:
        log.warning(
            "there are no training examples; the network keeps its starting weights"
        )
        return TrainingResult(0, None, [EpochResult(network, None)] * settings.epochs)

    shards = _materialize_shards(
        examples,
        settings.shards,
        ceil(n_examples / (settings.shards * settings.max_shard_rows)),
    )
    round_ids = sorted(row.round for row in shards.select("round").distinct().collect())

    # The rows of the state are the weights and Adam's first and second moments.
    state = np.pad(network.parameters[None], ((0, 2), (0, 0)))
    steps = 0.0
    epochs = []
    for epoch in range(1, settings.epochs + 1):
        round_order = (
            np.random.default_rng([settings.seed, epoch])
            .permutation(round_ids)
            .tolist()
        )
        state, steps, loss = _train_epoch(
            shards, round_order, _ShardTask(layout, settings, epoch, steps), state
        )
        epochs.append(
            EpochResult(replace(network, parameters=state[0].copy()), loss / n_examples)
        )
        log.info(
            "epoch %d of %d: training loss %.4f",
            epoch,
            settings.epochs,
            loss / n_examples,
        )
    return TrainingResult(n_examples, mean, epochs, n_non_finite)


def _materialize_shards(examples: DataFrame, n_shards: int, n_rounds: int) -> DataFrame:
    """Materialize ``examples`` as one row per ``round`` and ``shard``, so that reads cannot split or mix shards.

    Compression is per batch, so Spark never holds an uncompressed shard or converts it again in each epoch.
    """
    bucketed = examples.withColumn(
        "cell", F.pmod("draw", F.lit(n_rounds * n_shards)).cast("int")
    )
    ordered = bucketed.repartitionById(
        n_rounds * n_shards, "cell"
    ).sortWithinPartitions("cell", *examples.columns)

    def pack_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for (cell, schema), group in groupby(
            _split_batches_by_cell(batches), lambda b: (b["cell"][0].as_py(), b.schema)
        ):
            sink = pa.BufferOutputStream()
            options = pa.ipc.IpcWriteOptions(compression="zstd", use_threads=False)
            with pa.ipc.new_stream(sink, schema, options=options) as writer:
                for batch in group:
                    writer.write_batch(batch)
            round_id, shard = divmod(cell, n_shards)
            yield pa.record_batch(
                {
                    "examples": [sink.getvalue().to_pybytes()],
                    "round": [round_id],
                    "shard": [shard],
                }
            )

    shards = ordered.drop("draw").mapInArrow(
        pack_shards, "examples binary, round bigint, shard bigint"
    )
    return materialize(shards, "shards", ["round", "shard"])


def _split_batches_by_cell(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Split each batch wherever its ``cell`` value changes."""
    for batch in batches:
        ends = pc.run_end_encode(batch["cell"]).run_ends.to_pylist()
        yield from (batch[start:end] for start, end in pairwise([0, *ends]))


def _unpack_shard(examples: pa.BinaryScalar) -> pa.RecordBatch:
    """Deserialize a shard written by ``_materialize_shards``."""
    reader = pa.ipc.open_stream(
        examples.as_buffer(), options=pa.ipc.IpcReadOptions(use_threads=False)
    )
    return pa.concat_batches(list(reader))


class _Adam:
    """In-place Adam optimizer over a state whose rows are the weights and the first and second moments."""

    def __init__(self, state: np.ndarray, learning_rate: float, steps: float):
        self.steps = steps
        self._own_steps = 0
        self._learning_rate = learning_rate
        self._moments = state[1:]
        buffer = np.empty(_WEIGHTS_PER_CHUNK, state.dtype)
        self._stretches = []
        for start in range(0, state.shape[1], _WEIGHTS_PER_CHUNK):
            chunk = slice(start, start + _WEIGHTS_PER_CHUNK)
            self._stretches.append(
                (chunk, *state[:, chunk], buffer[: state.shape[1] - start])
            )

    def step(self, gradient: np.ndarray) -> None:
        """Apply one Adam update to the weights. Overwrites ``gradient``."""
        if self._own_steps % _STEPS_PER_CLEARING == 0:
            for moment, floor in zip(self._moments, _MOMENT_FLOORS):
                moment[np.abs(moment) < floor] = 0
        self.steps, self._own_steps = self.steps + 1, self._own_steps + 1
        beta_1, beta_2 = _ADAM_DECAYS
        for chunk, weights, exp_avg, exp_avg_sq, buffer in self._stretches:
            grad = gradient[chunk]
            exp_avg += np.multiply(
                np.subtract(grad, exp_avg, out=buffer), 1 - beta_1, out=buffer
            )
            np.square(grad, out=grad)
            exp_avg_sq += np.multiply(
                np.subtract(grad, exp_avg_sq, out=grad), 1 - beta_2, out=grad
            )
            denominator = np.sqrt(
                np.divide(exp_avg_sq, 1 - beta_2**self.steps, out=buffer), out=buffer
            )
            denominator += _ADAM_EPSILON
            update = np.multiply(
                exp_avg, self._learning_rate / (1 - beta_1**self.steps), out=grad
            )
            weights -= np.divide(update, denominator, out=update)


@dataclass(frozen=True)
class _ShardTask:
    """One pass of mini-batch Adam over one shard."""

    layout: InputLayout
    settings: TrainingSettings
    epoch: int
    steps_before: float
    loss_before: float = 0.0

    def run(
        self, shard: int, rows: pa.RecordBatch, state: np.ndarray
    ) -> pa.RecordBatch:
        """Train on a shard and return its ``_PARTIAL_SCHEMA`` row, with state and steps weighted by row count."""
        state = state.copy()
        network = Network(self.layout, state[0], self.settings.hidden)
        optimizer = _Adam(state, self.settings.learning_rate, self.steps_before)
        loss = 0.0
        rng = np.random.default_rng([self.settings.seed, self.epoch, shard])
        for batch in _shuffled_batches(rows, self.settings.batch_size, rng):
            dense = dense_inputs(batch["dense"], np.float32)
            self.layout.hide_vectors(dense, self.settings.vector_dropout, rng)
            inputs = SparseInputs(self.layout, batch["category_idxs"], dense)
            gradient, batch_loss = network.gradient(inputs, batch["stars"].to_numpy())
            optimizer.step(gradient)
            loss += batch_loss
        return _build_partial(
            shard,
            self.loss_before,
            len(rows),
            loss,
            optimizer.steps * len(rows),
            state * len(rows),
        )


def _shuffled_batches(
    rows: pa.RecordBatch, batch_size: int, rng: np.random.Generator
) -> Iterator[pa.RecordBatch]:
    """Yield all rows, shuffled, in near-equal batches of at most ``batch_size``, gathering several per ``take``."""
    batch_indices = np.array_split(
        rng.permutation(len(rows)), ceil(len(rows) / batch_size)
    )
    for index_group in batched(batch_indices, ceil(_ROWS_PER_GATHER / batch_size)):
        gathered = rows.take(np.concatenate(index_group))
        for start, end in pairwise(accumulate(map(len, index_group), initial=0)):
            yield gathered.slice(start, end - start)


def _train_epoch(
    shards: DataFrame, round_ids: list[int], task: _ShardTask, state: np.ndarray
) -> tuple[np.ndarray, float, float]:
    """Run an epoch's rounds in the given order and return ``_average_partials`` of the last round."""
    spark, total = shards.sparkSession, None
    initial_state = spark.sparkContext.broadcast(state)
    try:
        with temporary_defaults(spark, _SHUFFLE_CLEANUP_CONF):
            for i, round_id in enumerate(round_ids):
                if i:
                    # Both branches compute the sum once, not per downstream task. Materializing truncates the lineage.
                    total = (
                        total.repartition(1)
                        if i % _ROUNDS_PER_JOB
                        else materialize(total, "network-state")
                    )
                total = _train_round(
                    shards.filter(F.col("round") == round_id),
                    task,
                    initial_state,
                    total,
                )
            return _average_partials(total.toArrow().to_pylist()[0])
    finally:
        initial_state.destroy()


def _train_round(
    shards: DataFrame,
    task: _ShardTask,
    initial_state: Broadcast,
    previous: DataFrame | None,
) -> DataFrame:
    """Run the task on every shard of a round and tree-aggregate the results into one ``_PARTIAL_SCHEMA`` row.

    :param previous: the previous round's result, or ``None`` to start an epoch's first round from ``initial_state``.
    """

    def train_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            round_task, state = task, initial_state.value
            if "before" in batch.column_names:
                state, steps, loss = _average_partials(batch["before"][0].as_py())
                round_task = _ShardTask(
                    task.layout, task.settings, task.epoch, steps, loss
                )
            for shard, packed in zip(batch["shard"].to_pylist(), batch["examples"]):
                yield round_task.run(shard, _unpack_shard(packed), state)

    if previous is not None:
        # A broadcast join would route the state through the driver, and an equi-join would shuffle the examples.
        shards = shards.crossJoin(
            previous.select(F.struct("*").alias("before")).hint("shuffle_replicate_nl")
        )
    partials = shards.mapInArrow(train_shards, _PARTIAL_SCHEMA)
    n_shards = task.settings.shards
    fan_in = task.settings.fan_in
    while n_shards > 1:
        n_shards = ceil(n_shards / fan_in)
        groups = partials.withColumn(
            "shard", F.floor(F.col("shard") / fan_in).cast("int")
        )
        partials = (
            groups.repartition(n_shards, "shard")
            .groupBy("shard")
            .applyInArrow(_sum_partials, _PARTIAL_SCHEMA)
        )
    return partials


def _build_partial(
    shard: int,
    loss_before: float,
    n_rows: int,
    loss: float,
    steps: float,
    state: np.ndarray,
) -> pa.RecordBatch:
    metrics = {
        "loss_before": [loss_before],
        "rows": [n_rows],
        "loss": [loss],
        "steps": [steps],
    }
    state_bytes = state.astype(np.float32).tobytes()
    return pa.record_batch(
        {"shard": pa.array([shard], pa.int32()), **metrics, "state": [state_bytes]}
    )


def _sum_partials(partials: pa.Table) -> pa.Table:
    values = partials.sort_by("shard").to_pydict()
    state = sum(
        np.frombuffer(state, np.float32).astype(np.float64) for state in values["state"]
    )
    totals = (sum(values[name]) for name in ("rows", "loss", "steps"))
    return pa.Table.from_batches(
        [_build_partial(values["shard"][0], values["loss_before"][0], *totals, state)]
    )


def _average_partials(total: dict) -> tuple[np.ndarray, float, float]:
    """Return the averaged state, its step count and the epoch's cumulative loss from a round's summed partials."""
    state = (np.frombuffer(total["state"], np.float32) / total["rows"]).reshape(3, -1)
    return state, total["steps"] / total["rows"], total["loss_before"] + total["loss"]
