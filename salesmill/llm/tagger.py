"""A character-level BiLSTM-CRF sequence tagger (Lample et al., 2016), in NumPy.

Arrays are time-major with the batch axis last, so each time step is one matrix product for a whole batch
of windows and both directions. Tag 0 (O) means outside any span; tag ``n`` means inside a span of type ``n``.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from salesmill.llm.arrays import code_points, counts_to_offsets, run_start_mask

STRIDE = 256
MARGIN = 24
INFERENCE_BATCH_SIZE = 768
TRAINING_BATCH_SIZE = 64
_NOT_ASCII = 128


class Tagger(NamedTuple):
    """Model weights. ``recurrent`` and ``readout`` have one matrix for each direction."""

    embedding: np.ndarray
    recurrent: np.ndarray
    readout: np.ndarray
    prior: np.ndarray
    transitions: np.ndarray


def encode_chars(text: str) -> np.ndarray:
    """Encode characters as ASCII codes, mapping all non-ASCII characters to one shared id."""
    return np.minimum(code_points(text), _NOT_ASCII).astype(np.uint8)


def tag_texts(
    tagger: Tagger, texts: Sequence[str]
) -> list[list[tuple[int, int, int, float]]]:
    """Return each text's spans as (tag, start, end, score margin), with end-exclusive code point offsets.

    Every text is split into overlapping windows, and each window is decoded. Where consecutive windows
    contain spans, their emissions are blended and decoded again as one sequence, so that a span crossing a
    window boundary is tagged consistently. Adjacent tagged characters form one span with their most frequent tag.
    The score margin is the log odds of the best path against the same path with that span tagged O.
    """
    window_counts = [(len(text) + MARGIN) // STRIDE + 1 for text in texts]
    window_offsets = counts_to_offsets(window_counts)
    padded = "".join(
        text.ljust(count * STRIDE) for text, count in zip(texts, window_counts)
    )
    windows = sliding_window_view(
        encode_chars(f"{'':{MARGIN}}{padded}{'':{MARGIN}}"), STRIDE + 2 * MARGIN
    )[::STRIDE]

    spans: list[list[tuple[int, int, int, float]]] = [[] for _ in texts]
    for window_id, tags, emissions in _decode_overlapping_windows(
        tagger, *_windows_with_spans(tagger, windows), window_offsets
    ):
        text_id = int(np.searchsorted(window_offsets, window_id, "right")) - 1
        offset = int(window_id - window_offsets[text_id]) * STRIDE - MARGIN
        for start, end in (
            np.flatnonzero(np.diff(tags > 0, prepend=False, append=False))
            .reshape(-1, 2)
            .tolist()
        ):
            score = _span_score_margin(emissions, tagger.transitions, tags, start, end)
            start = max(start, -offset)
            end = min(end, len(texts[text_id]) - offset)
            if start < end:
                spans[text_id].append(
                    (
                        int(np.bincount(tags[start:end]).argmax()),
                        offset + start,
                        offset + end,
                        score,
                    )
                )
    return spans


def train_tagger(
    char_ids: np.ndarray,
    tags: np.ndarray,
    num_tags: int,
    hidden_dim: int = 10,
    steps: int = 700,
    seed: int = 0,
) -> Tagger:
    """Train with Adam on ``steps`` seeded batches of equal-length windows (rows). An untrained model tags nothing."""
    rng = np.random.default_rng(seed)
    tagger = init_tagger(num_tags, hidden_dim, rng)
    first_moments, second_moments = (
        [np.zeros_like(weights) for weights in tagger] for _ in range(2)
    )
    for step in range(1, steps + 1 if len(char_ids) else 0):
        batch = rng.integers(len(char_ids), size=TRAINING_BATCH_SIZE)
        _, grads = loss_and_gradients(tagger, char_ids[batch].T, tags[batch].T)
        grad_scale = 1 / max(
            np.sqrt(sum(np.square(grad).sum() for grad in grads)), TRAINING_BATCH_SIZE
        )
        learning_rate = (
            0.04
            * min(1.0, 2.02 - 2 * step / steps)
            * (1 - 0.99**step) ** 0.5
            / (1 - 0.9**step)
        )
        for weights, grad, first_moment, second_moment in zip(
            tagger, grads, first_moments, second_moments
        ):
            first_moment += 0.1 * (grad_scale * grad - first_moment)
            second_moment += 0.01 * (np.square(grad_scale * grad) - second_moment)
            weights -= learning_rate * first_moment / (np.sqrt(second_moment) + 1e-6)
    return tagger


def init_tagger(
    num_tags: int, hidden_dim: int, rng: np.random.Generator, embed_dim: int = 8
) -> Tagger:
    """Initialise random weights, with similar embeddings within each of lowercase, uppercase and digits."""
    chars = [*map(chr, range(_NOT_ASCII)), "é"]
    classes = [
        ord(
            "a"
            if c.islower()
            else "A" if c.isupper() else "0" if c.isdigit() else max(c, " ")
        )
        for c in chars
    ]
    embedding = rng.normal(0, 0.7, (embed_dim, len(chars)))[:, classes] + rng.normal(
        0, 0.05, (embed_dim, len(chars))
    )
    recurrent = rng.normal(0, 0.2, (2, 4 * hidden_dim, hidden_dim + embed_dim + 1))
    recurrent[:, :hidden_dim, -1] = (
        1.0  # A positive forget gate bias retains the cell state early in training.
    )
    weights = (
        embedding,
        recurrent,
        np.zeros((2, num_tags, hidden_dim)),
        np.eye(num_tags)[0],
        np.eye(num_tags),
    )
    return Tagger(*(param.astype(np.float32) for param in weights))


def compute_emissions(
    tagger: Tagger, char_ids: np.ndarray, tape: list | None = None
) -> np.ndarray:
    """Compute each tag's score at each character, saving activations for backpropagation to ``tape`` if given."""
    (seq_len, batch_size), hidden_dim = char_ids.shape, tagger.readout.shape[-1]
    embedding = tagger.embedding.T.copy()
    bidirectional_ids = np.stack([char_ids, char_ids[::-1]], axis=1).copy()
    # Reuse the buffers across time steps so that they stay in the CPU cache.
    inputs = np.ones((2, tagger.recurrent.shape[-1], batch_size), embedding.dtype)
    cell = np.zeros((2, hidden_dim, batch_size), embedding.dtype)
    gates = np.empty((2, 4 * hidden_dim, batch_size), embedding.dtype)
    outputs = inputs[:, :hidden_dim]
    forget_gate, input_gate, output_gate, candidate = np.split(gates, 4, axis=1)
    sigmoids = gates[:, : 3 * hidden_dim]
    emissions = np.tile(tagger.prior[:, None], (seq_len, 1, batch_size))
    outputs[:] = 0.0
    for t in range(seq_len):
        inputs[:, hidden_dim:-1] = embedding.take(bidirectional_ids[t], axis=0).mT
        np.tanh(np.matmul(tagger.recurrent, inputs, out=gates), out=gates)
        sigmoids *= 0.5
        sigmoids += 0.5
        if tape is not None:
            tape.append((inputs.copy(), gates.copy(), cell.copy()))
        cell *= forget_gate
        cell += np.multiply(input_gate, candidate, out=candidate)
        np.multiply(output_gate, np.tanh(cell, out=candidate), out=outputs)
        forward_scores, backward_scores = tagger.readout @ outputs
        emissions[t] += forward_scores
        emissions[-1 - t] += backward_scores
    return emissions


def loss_and_gradients(
    tagger: Tagger, char_ids: np.ndarray, tags: np.ndarray
) -> tuple[float, Tagger]:
    """Return the summed negative log likelihood of the tags and its gradient with respect to every weight."""
    tape, hidden_dim = [], tagger.readout.shape[-1]
    loss, d_emissions, d_transitions = _crf_loss(
        compute_emissions(tagger, char_ids, tape), tagger.transitions, tags
    )
    inputs, gates, prev_cell = map(np.array, zip(*tape))
    forget_gate, input_gate, output_gate, candidate = np.split(gates, 4, axis=2)
    tanh_cell = np.tanh(forget_gate * prev_cell + input_gate * candidate)
    d_scores = np.stack([d_emissions, d_emissions[::-1]], axis=1)
    d_outputs = tagger.readout.mT @ d_scores

    # Each gate's gradient is a factor known from the forward pass times the cell or output gradient.
    cell_factors = output_gate * (1 - tanh_cell**2)
    gated = (forget_gate, prev_cell), (input_gate, candidate), (output_gate, tanh_cell)
    sigmoid_factors = [2 * gate * (1 - gate) * value for gate, value in gated]
    d_gates = np.concatenate(
        [*sigmoid_factors, input_gate * (1 - candidate**2)], axis=2
    )
    d_inputs = np.zeros((len(inputs) + 1, *inputs.shape[1:]), inputs.dtype)
    d_cell = 0.0
    for t in reversed(range(len(inputs))):
        d_output = d_outputs[t] + d_inputs[t + 1, :, :hidden_dim]
        d_cell = d_cell + d_output * cell_factors[t]
        d_gates[t] *= np.concatenate([d_cell, d_cell, d_output, d_cell], axis=1)
        d_inputs[t] = tagger.recurrent.mT @ d_gates[t]
        d_cell = d_cell * forget_gate[t]

    d_embedded = (d_inputs[:-1, 0] + d_inputs[-2::-1, 1])[:, hidden_dim:-1].swapaxes(
        0, 1
    )
    return loss, Tagger(
        embedding=np.array(
            [
                np.bincount(char_ids.ravel(), row.ravel(), _NOT_ASCII + 1)
                for row in d_embedded
            ]
        ),
        recurrent=(d_gates @ inputs.mT).sum(0),
        readout=(d_scores @ (output_gate * tanh_cell).mT).sum(0),
        prior=d_emissions.sum((0, 2)),
        transitions=d_transitions,
    )


def viterbi(emissions: np.ndarray, transitions: np.ndarray) -> np.ndarray:
    """Return the highest-scoring tag sequence for each window."""
    # Scores are relative to the all-O path, which keeps them small regardless of sequence length.
    scores = np.ascontiguousarray(emissions - emissions[:, :1])
    rel_trans = (transitions - transitions[0, 0])[:, :, None]
    for t in range(1, len(scores)):
        scores[t] += (scores[t - 1, :, None] + rel_trans).max(0)
    tags = np.empty((len(scores), scores.shape[-1]), np.int64)
    tags[-1] = scores[-1].argmax(0)
    for t in reversed(range(len(scores) - 1)):
        tags[t] = (scores[t] + transitions[:, tags[t + 1]]).argmax(0)
    return tags


def _crf_loss(
    emissions: np.ndarray, transitions: np.ndarray, tags: np.ndarray
) -> tuple[float, np.ndarray, np.ndarray]:
    """Compute the CRF loss and its emission and transition gradients with the scaled forward-backward algorithm."""
    emissions = emissions - emissions.max(1, keepdims=True)
    likelihoods = np.exp(emissions, dtype=np.float64)
    exp_trans = np.exp(transitions, dtype=np.float64)
    forward = likelihoods.copy()
    backward = np.ones_like(likelihoods)
    scales = np.empty(tags.shape)
    for t in range(len(tags)):
        if t:
            forward[t] *= exp_trans.T @ forward[t - 1]
        scales[t] = forward[t].sum(0)
        forward[t] /= scales[t]
    weighted_backward = likelihoods / scales[:, None]
    for t in reversed(range(1, len(tags))):
        weighted_backward[t] *= backward[t]
        backward[t - 1] = exp_trans @ weighted_backward[t]

    one_hot = (tags[:, None] == np.arange(len(exp_trans))[:, None]).astype(
        emissions.dtype
    )
    observed_counts = (one_hot[:-1] @ one_hot[1:].mT).sum(0)
    loss = (
        np.log(scales).sum()
        - (emissions * one_hot).sum()
        - (transitions * observed_counts).sum()
    )
    expected_counts = exp_trans * (forward[:-1] @ weighted_backward[1:].mT).sum(0)
    return (
        float(loss),
        (forward * backward - one_hot).astype(emissions.dtype),
        expected_counts - observed_counts,
    )


def _span_score_margin(
    emissions: np.ndarray,
    transitions: np.ndarray,
    tags: np.ndarray,
    start: int,
    end: int,
) -> float:
    """Return a span's score relative to tagging it O, including its entry and exit transitions."""
    positions = np.arange(start, end)
    path = tags[max(start - 1, 0) : end + 1]
    rel_trans = transitions[path[:-1], path[1:]] - transitions[0, 0]
    return float(
        (emissions[positions, tags[positions]] - emissions[positions, 0]).sum()
        + rel_trans.sum()
    )


def _windows_with_spans(
    tagger: Tagger, windows: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices and emissions of the windows whose best path contains a non-O tag."""
    candidate_ids, candidate_emissions = [], []
    for start in range(0, len(windows), INFERENCE_BATCH_SIZE):
        emissions = compute_emissions(
            tagger, windows[start : start + INFERENCE_BATCH_SIZE].T
        )
        batch_indices = np.flatnonzero(
            gain_upper_bound(emissions, tagger.transitions) > 0
        )
        candidate_ids.append(start + batch_indices)
        candidate_emissions.append(emissions.take(batch_indices, axis=2))
    emissions = np.concatenate(candidate_emissions, axis=2)
    has_span = viterbi(emissions, tagger.transitions).any(0)
    return np.concatenate(candidate_ids)[has_span], emissions[:, :, has_span]


def gain_upper_bound(emissions: np.ndarray, transitions: np.ndarray) -> np.ndarray:
    """Return an upper bound on any span's gain over the all-O path, so most windows can skip Viterbi decoding."""
    rel_trans = transitions - transitions[0, 0]
    max_inner_trans = rel_trans[1:, 1:].max(0)
    gains = (emissions[:, 1:] + max_inner_trans[:, None]).max(1) - emissions[:, 0]
    entry_score = (rel_trans[0, 1:] - max_inner_trans).max()
    exit_score = rel_trans[1:, 0].max()
    gains[0] -= max_inner_trans.min()
    for t in range(1, len(gains)):
        gains[t] += np.maximum(gains[t - 1], entry_score)
    return np.maximum(gains.max(0) + exit_score, gains[-1])


def _decode_overlapping_windows(
    tagger: Tagger,
    window_ids: np.ndarray,
    emissions: np.ndarray,
    window_offsets: np.ndarray,
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Decode each run of consecutive windows of a text as one sequence; yield its first window, tags and emissions.

    Overlapping emissions are averaged, weighted by the character's distance from each window's edge.
    """
    positions = np.arange(1, len(emissions) + 1, dtype=np.float32)
    weights = np.minimum(positions, positions[::-1])[:, None, None]
    run_starts = np.flatnonzero(
        run_start_mask(window_ids - np.arange(len(window_ids)))
        | np.isin(window_ids, window_offsets)
    )
    run_lengths = np.diff(run_starts, append=len(window_ids))
    for length in np.unique(run_lengths):
        starts = run_starts[run_lengths == length]
        blended = np.zeros(
            (length * STRIDE + 2 * MARGIN, emissions.shape[1], len(starts)), np.float32
        )
        weight_sums = np.zeros((len(blended), 1, 1), np.float32)
        for step in range(length):
            window_slice = slice(step * STRIDE, step * STRIDE + len(emissions))
            blended[window_slice] += weights * emissions[:, :, starts + step]
            weight_sums[window_slice] += weights
        blended /= weight_sums
        yield from zip(
            window_ids[starts],
            viterbi(blended, tagger.transitions).T,
            np.moveaxis(blended, 2, 0),
        )
