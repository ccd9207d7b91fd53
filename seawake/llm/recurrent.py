"""A small gated recurrent network over words, in numpy.

The network reads an embedding of each word and predicts the next word in two
steps: its class, then the word within the class.  Words outside the vocabulary
share embeddings and fall into outer classes, both by their hash.  Many documents run side by side in lanes;
a lane carries its state from window to window until its document ends, and
gradients reach back to the start of a window.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np

CLASSES = 64
CLASS_WORDS = 64
INNER_WORDS = CLASSES * CLASS_WORDS
#: Classes of the words outside the vocabulary.
OUTER_CLASSES = 16
#: Embeddings that the words outside the vocabulary share.
SHARED_INPUTS = 4096
#: One more stands for the start of a document.
INPUTS = INNER_WORDS + SHARED_INPUTS + 1
HIDDEN = 16
WINDOW = 64
LANES = 1024


def initial(counts: np.ndarray, outside: np.ndarray) -> dict[str, np.ndarray]:
    """Weights that predict every word by its count, whatever came before.

    ``counts`` holds the vocabulary's counts, most frequent first, and ``outside``
    those of the outer classes.
    """
    words = np.zeros(INNER_WORDS)
    words[:len(counts)] = counts
    words = words.reshape(CLASSES, CLASS_WORDS)
    rng = np.random.default_rng(7)
    weights = {
        "inputs": rng.normal(0, 0.3, (INPUTS, 3 * HIDDEN)),
        "carry": rng.normal(0, 0.2, (HIDDEN, 3 * HIDDEN)),
        "classes": np.zeros((HIDDEN, CLASSES + OUTER_CLASSES)),
        "class_bias": np.log((np.append(words.sum(axis=1), outside) + 1e-3) / (words.sum() + outside.sum() + 1)),
        "words": np.zeros((CLASSES, HIDDEN, CLASS_WORDS)),
        "word_bias": np.log((words + 1e-3) / (words.sum(axis=1, keepdims=True) + 1)),
    }
    return {name: value.astype(np.float32) for name, value in weights.items()}


def lanes(lengths: np.ndarray, width: int = LANES) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each document's lane and first step, and the lanes' lengths, longest first.

    Documents that would fill a tenth of a lane start first, the others follow as they come.
    """
    lane, first = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    ends = [(0, i) for i in range(min(width, len(lengths)))]
    long = np.where(lengths * width * 10 > lengths.sum(), lengths, 0)
    for doc in np.argsort(-long, kind="stable"):
        end, i = heapq.heappop(ends)
        lane[doc], first[doc] = i, end
        heapq.heappush(ends, (end + int(lengths[doc]), i))
    total = np.bincount(lane, lengths, minlength=len(ends)).astype(np.int64)
    order = np.argsort(-total, kind="stable")
    place = np.argsort(order)
    return place[lane], first, total[order]


def _softmax(logits: np.ndarray, target: np.ndarray, learn: bool) -> tuple[np.ndarray, np.ndarray]:
    """Log-probability of the targets and, to learn, the probabilities less the targets.

    Biases start as log-probabilities, so logits stay far below the limit of their type.
    """
    rows = np.arange(len(target))
    chosen = logits[rows, target]
    if logits.max(initial=0) > 80:
        np.minimum(logits, 80, out=logits)
    np.exp(logits, out=logits)
    total = logits @ np.ones(logits.shape[1], np.float32)
    if learn:
        logits *= (1 / total)[:, None]
        logits[rows, target] -= 1
    return chosen - np.log(total), logits


def predict(w: dict, states: np.ndarray, words: np.ndarray, learn: bool) -> tuple[np.ndarray, np.ndarray | None, dict]:
    """Natural log-probability of each word after its state; gradients for the states and weights.

    From ``INNER_WORDS`` on, ``words`` are outer classes, whose words are left to the caller.
    """
    # Sorted by class, the words of a class are one slice.  Short integers sort fastest.
    order = np.argsort(words.astype(np.uint16), kind="stable")
    states, words = np.take(states, order, axis=0), words[order]
    kind = np.where(words < INNER_WORDS, words // CLASS_WORDS, words - INNER_WORDS + CLASSES)
    log_p, wrong = _softmax(states @ w["classes"] + w["class_bias"], kind, learn)
    grads: dict[str, np.ndarray] = {}
    back = None
    if learn:
        back = wrong @ w["classes"].T
        grads = {"classes": states.T @ wrong, "class_bias": wrong.sum(axis=0),
                 "words": np.zeros_like(w["words"]), "word_bias": np.zeros_like(w["word_bias"])}
    cuts = np.searchsorted(kind, np.arange(CLASSES + 1))
    for c in np.flatnonzero(np.diff(cuts)):
        at = slice(cuts[c], cuts[c + 1])
        inside, wrong = _softmax(states[at] @ w["words"][c] + w["word_bias"][c], words[at] - c * CLASS_WORDS, learn)
        log_p[at] += inside
        if learn:
            back[at] += wrong @ w["words"][c].T
            grads["words"][c], grads["word_bias"][c] = states[at].T @ wrong, wrong.sum(axis=0)
    place = np.empty_like(order)
    place[order] = np.arange(len(order))
    return log_p[place], back[place] if learn else None, grads


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * np.tanh(0.5 * x) + 0.5


def windows(words: np.ndarray, read: np.ndarray, lengths: np.ndarray) -> Iterator[tuple]:
    """(positions, inputs, fresh) of each window over all documents side by side.

    ``positions`` point into ``words``, -1 beyond a lane's end; ``inputs`` are the
    rows of the input table read before each word, ``fresh`` marks documents' first
    words.  Memory grows with the words, not with the longest document times the lanes.
    """
    lane, first, total = lanes(lengths)
    begin = np.cumsum(total) - total
    inside = np.arange(len(words), dtype=np.int32) - np.repeat((np.cumsum(lengths) - lengths).astype(np.int32), lengths)
    # All lanes one after the other: documents follow each other without gaps.
    stream = np.empty(len(words), np.int32)
    stream[np.repeat((begin[lane] + first).astype(np.int32), lengths) + inside] = np.arange(len(words), dtype=np.int32)
    before = np.where(inside == 0, INPUTS - 1, np.roll(read, 1)).astype(np.int32)
    for start in range(0, int(total[0]), WINDOW):
        active = int(np.searchsorted(-total, -start, "left"))
        steps = np.arange(start, min(start + WINDOW, int(total[0])))[:, None]
        positions = np.where(steps < total[:active], stream[np.minimum(begin[:active] + steps, len(words) - 1)], -1)
        yield positions, before[positions], (inside[positions] == 0)


def run(w: dict, words: np.ndarray, read: np.ndarray, lengths: np.ndarray, rate: float = 0.0) -> np.ndarray:
    """Natural log-probability of every word of consecutive documents; with a ``rate``, learns on the way.

    ``words`` are what the network predicts, ``read`` the rows of the input table for the same words.
    """
    out = np.zeros(len(words), np.float32)
    state = np.zeros((min(LANES, len(lengths)), HIDDEN), np.float32)
    moments = {name: (np.zeros_like(v), np.zeros_like(v)) for name, v in w.items()} if rate else {}
    for step, (positions, inputs, fresh) in enumerate(windows(words, read, lengths), 1):
        h = state[:positions.shape[1]]
        known = np.take(w["inputs"], inputs, axis=0)
        begins = fresh.any(axis=1)
        states, kept = np.empty((*positions.shape, HIDDEN), np.float32), []
        for t in range(len(positions)):
            if begins[t]:
                h = np.where(fresh[t][:, None], np.float32(0), h)
            carried = h @ w["carry"]
            gates = _sigmoid(known[t, :, :2 * HIDDEN] + carried[:, :2 * HIDDEN])
            reset, keep = gates[:, :HIDDEN], gates[:, HIDDEN:]
            new = np.tanh(known[t, :, 2 * HIDDEN:] + reset * carried[:, 2 * HIDDEN:])
            if rate:
                kept.append((h, carried, reset, keep, new))
            h = new + keep * (h - new)
            states[t] = h
        state = h
        real = positions >= 0
        log_p, back, grads = predict(w, states[real], words[positions[real]], bool(rate))
        out[positions[real]] = log_p
        if rate:
            errors = np.zeros_like(states)
            errors[real] = back
            grads |= _backward(w, errors, inputs, fresh, kept)
            _adjust(w, grads, moments, rate, len(log_p), step)
    return out


def _backward(w: dict, errors: np.ndarray, inputs: np.ndarray, fresh: np.ndarray, kept: list) -> dict:
    """Gradients of the recurrent weights from the window's end back to its start."""
    read = np.empty((*errors.shape[:2], 3 * HIDDEN), np.float32)
    carry, later = np.zeros_like(w["carry"]), 0
    for t in range(len(errors) - 1, -1, -1):
        before, carried, reset, keep, new = kept[t]
        error = errors[t] + later
        d_new = error * (1 - keep) * (1 - new * new)
        d_keep = error * (before - new) * keep * (1 - keep)
        d_reset = d_new * carried[:, 2 * HIDDEN:] * reset * (1 - reset)
        read[t] = np.concatenate([d_reset, d_keep, d_new], axis=1)
        d_carried = np.concatenate([d_reset, d_keep, d_new * reset], axis=1)
        carry += before.T @ d_carried
        later = error * keep + d_carried @ w["carry"].T
        later[fresh[t]] = 0
    # Sorted by input, the gradients of one embedding are one slice.
    flat = inputs.ravel()
    order = np.argsort(flat.astype(np.uint16), kind="stable")
    first = np.flatnonzero(np.diff(flat[order], prepend=-1))
    table = np.zeros_like(w["inputs"])
    table[flat[order[first]]] = np.add.reduceat(np.take(read.reshape(len(flat), -1), order, axis=0), first)
    return {"inputs": table, "carry": carry}


def _adjust(w: dict, grads: dict, moments: dict, rate: float, words: int, step: int) -> None:
    """One step of gradient descent, scaled by running moments of the gradients.

    Windows in which few documents are left say little and move the weights little.
    """
    rate *= words / (LANES * WINDOW)
    for name, grad in grads.items():
        grad = grad / max(1, words)
        mean, square = moments[name]
        mean += 0.1 * (grad - mean)
        square += 0.01 * (grad * grad - square)
        w[name] -= rate * (mean / (1 - 0.9 ** step)) / (np.sqrt(square / (1 - 0.99 ** step)) + 1e-5)
