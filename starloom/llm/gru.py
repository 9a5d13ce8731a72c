"""Per-task training and scoring for a GRU language model with a class-factored softmax.

A symbol's probability is its class probability times its probability within that class. With ``n``
classes of ``n`` symbols, each step therefore computes ``2n`` outputs instead of ``n * n``.

Documents are batched into parallel sequences called lanes. The feature axis precedes the lane axis,
so that every gate and every softmax is a contiguous slice. ``END_SYMBOL`` terminates a document and
resets the lane's hidden state when it is read as input.
"""

from __future__ import annotations

import heapq
import math

import numpy as np

END_SYMBOL = 0

_SCORING_BATCH_SIZE = 8192
_MAX_SCORING_LANES = 512

# Base-2 logits up to this magnitude are safe to exponentiate in float32 without max subtraction.
_SAFE_BITS = 60

Weights = dict[str, np.ndarray]


def init_weights(counts: np.ndarray, hidden: int, seed: int = 0) -> Weights:
    """Initialize weights to predict unigram frequencies. Biases are stored as a final column."""
    num_classes = math.isqrt(len(counts))
    rng = np.random.default_rng(seed)
    probs = ((counts + 1) / (counts + 1).sum()).reshape(num_classes, num_classes)
    weights = {
        "embedding": rng.normal(0, 0.3, (len(counts), hidden)),
        "input": rng.normal(0, hidden**-0.5, (3 * hidden, hidden + 1)),
        "recurrent": rng.normal(0, 0.5 * hidden**-0.5, (3 * hidden, hidden)),
        "classes": np.zeros((num_classes, hidden + 1)),
        "members": np.zeros((num_classes, num_classes, hidden + 1)),
    }
    # Bias the update gates from 0.5 down to nearly 0 so the units cover a range of timescales.
    weights["input"][:hidden, -1] = np.linspace(0, -4, hidden)
    weights["classes"][:, -1] = np.log(probs.sum(axis=1))
    weights["members"][:, :, -1] = np.log(probs / probs.sum(axis=1, keepdims=True))
    return {name: values.astype(np.float32) for name, values in weights.items()}


class BPTTWindow:
    """Forward and backward passes over one window of time steps for all lanes.

    ``inputs`` and ``targets`` have shape (steps, lanes). ``state`` is the final hidden state of
    the previous window.
    """

    def __init__(
        self,
        weights: Weights,
        inputs: np.ndarray,
        targets: np.ndarray,
        state: np.ndarray,
    ):
        self.weights, self.inputs = weights, inputs
        self.state = self._recur(state)
        self.log_likelihoods = self._predict(targets.ravel()).reshape(targets.shape)

    def _recur(self, state: np.ndarray) -> np.ndarray:
        (steps, lanes), hidden, dtype = self.inputs.shape, len(state), state.dtype
        self.embedded = np.ones((steps, hidden + 1, lanes), dtype)
        self.embedded[:, :hidden] = (
            self.weights["embedding"].take(self.inputs, 0).swapaxes(1, 2)
        )
        self.carried = (self.inputs != END_SYMBOL).astype(dtype)
        self.gates = self.weights["input"] @ self.embedded
        self.echoes = np.empty_like(self.gates)
        self.before, self.after = np.empty((2, steps, hidden, lanes), dtype)
        for step, gates in enumerate(self.gates):
            prev_state = np.multiply(state, self.carried[step], out=self.before[step])
            state_proj = np.matmul(
                self.weights["recurrent"], prev_state, out=self.echoes[step]
            )
            update_reset = gates[: 2 * hidden]
            candidate = gates[2 * hidden :]
            update_reset += state_proj[: 2 * hidden]
            _sigmoid_inplace(update_reset)
            candidate += update_reset[hidden:] * state_proj[2 * hidden :]
            np.tanh(candidate, out=candidate)
            state = np.subtract(candidate, prev_state, out=self.after[step])
            state *= update_reset[:hidden]
            state += prev_state
        return state

    def _predict(self, targets: np.ndarray) -> np.ndarray:
        """Compute the log-likelihood of each target, batching the targets by class."""
        num_classes, num_features = self.weights["classes"].shape
        self.order = np.argsort(targets, kind="stable")
        sorted_targets = targets.take(self.order).astype(np.intp)
        self.own_class = sorted_targets // num_classes
        self.own_place = sorted_targets - self.own_class * num_classes
        bounds = np.searchsorted(self.own_class, np.arange(num_classes + 1)).tolist()
        self.runs = [
            (i, slice(a, b))
            for i, (a, b) in enumerate(zip(bounds, bounds[1:]))
            if a < b
        ]
        features = np.ones((*self.inputs.shape, num_features), self.after.dtype)
        features[:, :, :-1] = self.after.swapaxes(1, 2)
        self.features = features.reshape(-1, num_features).take(self.order, 0)
        base2_features = np.multiply(self.features.T, math.log2(math.e), order="C")
        self.class_odds = self.weights["classes"] @ base2_features
        self.place_odds = np.empty_like(self.class_odds)
        for class_id, span in self.runs:
            member_weights = self.weights["members"][class_id]
            np.matmul(
                member_weights, base2_features[:, span], out=self.place_odds[:, span]
            )
        class_log_probs, self.class_totals = _softmax_odds(
            self.class_odds, self.own_class
        )
        member_log_probs, self.place_totals = _softmax_odds(
            self.place_odds, self.own_place
        )
        log_probs = np.empty(len(targets), features.dtype)
        log_probs[self.order] = class_log_probs + member_log_probs
        return log_probs

    def gradients(self, loss_weights: np.ndarray) -> Weights:
        """Return the gradients of the negative log-likelihood weighted by ``loss_weights``.

        Backpropagation stops at the start of the window. It overwrites the cached activations, so
        this method can be called only once.
        """
        grads = {name: np.zeros_like(values) for name, values in self.weights.items()}
        self._unroll(self._blame_states(loss_weights.ravel()[self.order], grads), grads)
        return grads

    def _blame_states(self, loss_weights: np.ndarray, grads: Weights) -> np.ndarray:
        columns = np.arange(len(loss_weights))
        d_class_logits = self.class_odds
        d_member_logits = self.place_odds
        d_class_logits *= loss_weights / self.class_totals
        d_member_logits *= loss_weights / self.place_totals
        d_class_logits.ravel()[self.own_class * len(columns) + columns] -= loss_weights
        d_member_logits.ravel()[self.own_place * len(columns) + columns] -= loss_weights
        grads["classes"], d_outputs = d_class_logits @ self.features, np.empty_like(
            self.features[:, :-1]
        )
        member_weights = self.weights["members"][:, :, :-1]
        for class_id, span in self.runs:
            d_logits = d_member_logits[:, span]
            np.matmul(d_logits, self.features[span], out=grads["members"][class_id])
            np.matmul(d_logits.T, member_weights[class_id], out=d_outputs[span])
        d_outputs += d_class_logits.T @ self.weights["classes"][:, :-1]
        inverse_order = np.empty_like(self.order)
        inverse_order[self.order] = columns
        return (
            d_outputs.take(inverse_order, 0)
            .reshape(*self.inputs.shape, -1)
            .swapaxes(1, 2)
            .copy()
        )

    def _unroll(self, d_outputs: np.ndarray, grads: Weights) -> None:
        """Backpropagate through time.

        Overwrites ``self.gates`` and the recurrent projections in ``self.echoes`` with their
        gradients.
        """
        hidden = d_outputs.shape[1]
        d_state = np.zeros_like(self.state)
        for step in reversed(range(len(d_outputs))):
            gates = self.gates[step]
            state_proj = self.echoes[step]
            update = gates[:hidden]
            reset = gates[hidden : 2 * hidden]
            candidate = gates[2 * hidden :]
            d_state += d_outputs[step]
            d_candidate = d_state * update
            d_state -= d_candidate
            update *= d_state * (candidate - self.before[step])
            np.multiply(d_candidate, 1 - candidate * candidate, out=candidate)
            d_proj = candidate * reset
            np.multiply(d_proj * state_proj[2 * hidden :], 1 - reset, out=reset)
            state_proj[: 2 * hidden], state_proj[2 * hidden :] = (
                gates[: 2 * hidden],
                d_proj,
            )
            d_state += self.weights["recurrent"].T @ state_proj
            d_state *= self.carried[step]
        grads["recurrent"] = (self.echoes @ self.before.swapaxes(1, 2)).sum(axis=0)
        grads["input"] = (self.gates @ self.embedded.swapaxes(1, 2)).sum(axis=0)
        d_embedded = self.weights["input"][:, :hidden].T @ self.gates
        flat_indices = (
            self.inputs.astype(np.intp)[:, None] * hidden + np.arange(hidden)[:, None]
        )
        np.add.at(grads["embedding"].ravel(), flat_indices.ravel(), d_embedded.ravel())


def _sigmoid_inplace(values: np.ndarray) -> None:
    values *= 0.5
    np.tanh(values, out=values)
    values += 1
    values *= 0.5


def _softmax_odds(
    logits: np.ndarray, targets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Exponentiate base-2 logits in place and return target log-probabilities and column sums."""
    max_logits = logits.max(axis=0)
    if np.abs(max_logits).max() > _SAFE_BITS:
        logits -= max_logits
    target_logits = logits.take(targets * len(targets) + np.arange(len(targets)))
    normalizers = np.exp2(logits, out=logits).sum(axis=0)
    return target_logits * math.log(2) - np.log(normalizers), normalizers


class GRUTrainer:
    """Train a copy of the given weights with truncated backpropagation through time and RMSProp."""

    _DECAY = 0.98

    def __init__(self, weights: Weights, lanes: int, steps: int, learning_rate: float):
        self.weights = {name: values.copy() for name, values in weights.items()}
        self.squares = {name: np.zeros_like(values) for name, values in weights.items()}
        self.lanes = lanes
        self.steps = steps
        self.rate = learning_rate
        self.updates = self.tokens = 0

    def read(self, symbols: np.ndarray) -> None:
        """Train on every symbol in a sequence of complete documents, with one update per window."""
        seq_len = -(-len(symbols) // self.lanes)
        stream = np.full(seq_len * self.lanes + 1, END_SYMBOL, symbols.dtype)
        stream[1 : len(symbols) + 1] = symbols
        mask = np.arange(seq_len * self.lanes) < len(symbols)
        inputs, targets, mask = (
            values.reshape(self.lanes, seq_len).T
            for values in (stream[:-1], stream[1:], mask)
        )
        state = np.zeros((self.weights["embedding"].shape[1], self.lanes), np.float32)
        for start in range(0, seq_len, self.steps):
            steps = slice(start, start + self.steps)
            window = BPTTWindow(
                self.weights, inputs[steps].copy(), targets[steps].copy(), state
            )
            self._update(window.gradients(mask[steps].astype(np.float32)))
            state = window.state
        self.tokens += len(symbols)

    def _update(self, grads: Weights) -> None:
        self.updates += 1
        step_size = self.rate * math.sqrt(1 - self._DECAY**self.updates)
        for name, grad in grads.items():
            square_avg = self.squares[name]
            square_avg *= self._DECAY
            square_avg += (1 - self._DECAY) * np.square(grad) + 1e-8
            grad *= step_size / np.sqrt(square_avg)
            self.weights[name] -= grad


def log_likelihoods(
    weights: Weights, symbols: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Return each document's natural log-likelihood, carrying its hidden state across windows."""
    lanes = int(min(_MAX_SCORING_LANES, lengths.sum() // lengths.max()))
    lane_ids, offsets = _assign_lanes(lengths, lanes)
    seq_len = int((offsets + lengths).max()) + 1
    packed = np.full((lanes, seq_len), END_SYMBOL, symbols.dtype)
    for lane, start, doc in zip(
        lane_ids, offsets + 1, np.split(symbols, np.cumsum(lengths))
    ):
        packed[lane, start : start + len(doc)] = doc
    scores = np.empty((lanes, seq_len - 1), np.float32)
    state = np.zeros((weights["embedding"].shape[1], lanes), np.float32)
    steps = _SCORING_BATCH_SIZE // lanes
    for start in range(0, seq_len - 1, steps):
        batch = packed[:, start : start + steps + 1].T.copy()
        window = BPTTWindow(weights, batch[:-1], batch[1:], state)
        scores[:, start : start + steps], state = window.log_likelihoods.T, window.state
    spans = zip(lane_ids, offsets, offsets + lengths)
    return np.array(
        [scores[lane, start:end].sum(dtype=np.float64) for lane, start, end in spans]
    )


def _assign_lanes(lengths: np.ndarray, lanes: int) -> tuple[np.ndarray, np.ndarray]:
    """Assign documents, longest first, to the least loaded lane. Return lane IDs and offsets."""
    lane_ids, offsets = np.empty((2, len(lengths)), np.int64)
    lane_heap = [(0, lane) for lane in range(lanes)]
    for doc_idx in np.argsort(-lengths, kind="stable").tolist():
        start, lane = lane_heap[0]
        heapq.heapreplace(lane_heap, (start + int(lengths[doc_idx]), lane))
        offsets[doc_idx], lane_ids[doc_idx] = start, lane
    return lane_ids, offsets
