"""Toxicity scores of whole texts from a small recurrent network.

A text is read in overlapping windows of words. Each word enters as an embedding of
the whole word plus the sum of embeddings of its character 4-grams, so inflected or
composed insults that were never seen still resemble known ones. A gated recurrent
network reads a window in both directions, attention pools its states, and the
text's score is that of its most toxic window.

Only texts as a whole carry labels, so training alternates: score all windows of the
sample, then learn from the highest window of each text. The sample is bounded by
``MAX_PER_CLASS`` texts of each label and ``MAX_CHARS`` characters a text. Scoring has no
such bounds.

Words are compared with A-Z lower-cased. Null, empty and blank texts score 0.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from cropscope.llm.words import TextSlice, text_slices

MAX_PER_CLASS = 1500
MAX_CHARS = 12_000
REJECT_AT = 0.3
WINDOW, STEP = 48, 24
WORD_ROWS, GRAM_ROWS, EMBED, HIDDEN = 1 << 13, 1 << 15, 8, 8
# Every sample is read as often as this many steps take.
STEPS, BATCH, RATE, DECAY = 656, 64, 0.01, 1e-5
_LOWER = np.arange(256, dtype=np.uint64)
_LOWER[65:91] += 32
_LOWER[[9, 10, 11, 12, 13]] = 32


class Windows:
    """The distinct words of some texts and the windows over them.

    ``at`` is (windows, WINDOW) with positions in the distinct words, 0 where a text has
    ended; ``doc`` is the text of each window.
    """

    def __init__(self, s: TextSlice):
        distinct, first, which = np.unique(s.word_hash(), return_index=True, return_inverse=True)
        self.word = (distinct & np.uint64(WORD_ROWS - 1)).astype(np.int64)
        start, size = s.start[first], s.end[first] - s.start[first]
        n = np.maximum(size - 1, 1)  # 4-grams from one mark before the word to one after it
        self.gram_of = np.repeat(np.arange(len(n)), n)
        offset = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n) - 1
        gram = np.zeros(len(offset), dtype=np.uint64)
        for k in range(4):
            inside = (offset + k >= 0) & (offset + k < size[self.gram_of])
            byte = s.data[np.where(inside, start[self.gram_of] + offset + k, 0)] if len(s.data) else np.zeros(0, np.uint8)
            gram = gram << np.uint64(8) | np.where(inside, _LOWER[byte], np.uint64(32))
        self.gram = (gram * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(49)).astype(np.int64)
        self.gram_start = np.cumsum(n) - n

        count = np.where(s.n_words > 0, 1 + np.maximum(0, -(-(s.n_words - WINDOW) // STEP)), 0)
        self.doc = np.repeat(np.arange(s.n), count)
        begin = np.cumsum(s.n_words) - s.n_words
        nth = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
        position = nth[:, None] * STEP + np.arange(WINDOW)
        inside = position < s.n_words[self.doc][:, None]
        self.at = np.where(inside, np.concatenate([which + 1, [0]])[np.where(inside, begin[self.doc][:, None] + position, len(which))], 0)


    def only(self, rows: np.ndarray) -> Windows:
        """The given windows with just the words they use."""
        few, at = object.__new__(Windows), self.at[rows]
        used, new = np.unique(at, return_inverse=True)
        filled = used[0] > 0
        used, few.at = used[used > 0] - 1, new.reshape(at.shape) + filled
        n = np.diff(self.gram_start, append=len(self.gram))[used]
        few.word, few.doc, few.gram_start = self.word[used], self.doc[rows], np.cumsum(n) - n
        few.gram_of = np.repeat(np.arange(len(n)), n)
        few.gram = self.gram[self.gram_start[used][few.gram_of] + np.arange(n.sum()) - few.gram_start[few.gram_of]]
        return few


def _squash(x: np.ndarray, room: np.ndarray) -> None:
    """Replace x by x / (1 + |x|), between -1 and 1; its slope is (1 - |result|) squared."""
    np.abs(x, out=room)
    room += 1
    x /= room



class Network:
    """Parameters and passes of the two-way recurrent network; all arrays are 32-bit floats."""

    def __init__(self, seed: int = 3):
        draw = np.random.default_rng(seed)
        weight = lambda *shape: (draw.standard_normal(shape) / np.sqrt(shape[0])).astype(np.float32)
        self.p = {"word": 0.3 * weight(WORD_ROWS, EMBED) * np.sqrt(WORD_ROWS).astype(np.float32),
                  "gram": 0.3 * weight(GRAM_ROWS, EMBED) * np.sqrt(GRAM_ROWS).astype(np.float32),
                  "attend": weight(2 * HIDDEN, 1), "out": weight(2 * HIDDEN, 1), "bias": np.full(1, -1, dtype=np.float32)}
        for way in "ab":
            self.p |= {f"in_{way}": weight(2 * EMBED, 3 * HIDDEN), f"own_{way}": weight(HIDDEN, 3 * HIDDEN),
                       f"gate_{way}": np.zeros(3 * HIDDEN, dtype=np.float32)}

    def inputs(self, w: Windows) -> np.ndarray:
        """Embeddings of the distinct words; row 0 stands for the end of a text."""
        x = np.zeros((len(w.word) + 1, 2 * EMBED), dtype=np.float32)
        if len(w.word):
            x[1:, :EMBED] = self.p["word"][w.word]
            x[1:, EMBED:] = np.add.reduceat(self.p["gram"][w.gram], w.gram_start)
        return x

    def _read(self, x: np.ndarray, at: np.ndarray, way: str, states: np.ndarray, keep: list | None) -> None:
        """Write the state after each word to ``states``; ``keep`` gets what the way back needs.

        The arrays of a step are reused, since allocating them costs more than the sums.
        """
        n, given = at.shape[1], x @ self.p[f"in_{way}"] + self.p[f"gate_{way}"]
        # Update gate, reset gate and new state lie apart, so every array below is contiguous.
        given, own = ([np.ascontiguousarray(part) for part in np.split(whole, 3, axis=1)] for whole in (given, self.p[f"own_{way}"]))
        z, r, new, fresh, u, room, h = np.zeros((7, n, HIDDEN), dtype=np.float32)
        for t in range(WINDOW) if way == "a" else reversed(range(WINDOW)):
            for gate, k in ((z, 0), (r, 1)):
                np.take(given[k], at[t], axis=0, out=gate, mode="clip")
                np.matmul(h, own[k], out=u)
                gate += u
                _squash(gate, room)
                gate *= 0.5
                gate += 0.5
            np.take(given[2], at[t], axis=0, out=new, mode="clip")
            np.matmul(h, own[2], out=fresh)
            np.multiply(r, fresh, out=u)
            new += u
            _squash(new, room)
            if keep is not None:
                keep.append((t, *(x.copy() for x in (h, z, r, new, fresh))))
            h -= new
            h *= z
            h += new
            states[t] = h

    def logits(self, x: np.ndarray, at: np.ndarray, keep: dict | None = None) -> np.ndarray:
        """The score of each window before it is turned into a probability."""
        steps = {way: [] if keep is not None else None for way in "ab"}
        states, by_step = np.empty((WINDOW, len(at), 2 * HIDDEN), dtype=np.float32), np.ascontiguousarray(at.T)
        for k, way in enumerate("ab"):
            self._read(x, by_step, way, states[:, :, k * HIDDEN : (k + 1) * HIDDEN], steps[way])
        focus = (states @ self.p["attend"][:, 0])
        focus[by_step == 0] = -1e9
        focus = np.exp(focus - focus.max(0))
        focus /= focus.sum(0)
        pooled = np.einsum("twh,tw->wh", states, focus)
        if keep is not None:
            keep.update(steps=steps, states=states, focus=focus, pooled=pooled)
        return pooled @ self.p["out"][:, 0] + self.p["bias"][0]

    def every_logit(self, w: Windows) -> np.ndarray:
        x = self.inputs(w)
        return np.concatenate([self.logits(x, w.at[k : k + 1024]) for k in range(0, len(w.at), 1024)])

    def gradients(self, w: Windows, x: np.ndarray, error: np.ndarray, keep: dict) -> dict[str, np.ndarray]:
        """Gradients of the loss whose derivative by the logit of each window is ``error``."""
        g = {name: np.zeros_like(value) for name, value in self.p.items()}
        states, focus, pooled = keep["states"], keep["focus"], keep["pooled"]
        g["out"], g["bias"] = pooled.T @ error[:, None], error.sum(keepdims=True)
        to_pooled = error[:, None] * self.p["out"][:, 0]
        to_focus = focus * ((states - pooled) * to_pooled).sum(2)
        g["attend"] = np.einsum("twh,tw->h", states, to_focus)[:, None]
        to_states = focus[:, :, None] * to_pooled + to_focus[:, :, None] * self.p["attend"][:, 0]
        to_x = np.zeros_like(x)
        for way, half in (("a", slice(0, HIDDEN)), ("b", slice(HIDDEN, None))):
            own, carried = self.p[f"own_{way}"], 0
            to_given = np.zeros((len(x), 3 * HIDDEN), dtype=np.float32)
            for t, h, z, r, new, u in reversed(keep["steps"][way]):
                dh = to_states[t][:, half] + carried
                d_new = dh * (1 - z) * (1 - np.abs(new)) ** 2
                # A gate is half of 1 + squashed x, so its slope is 2 * min(gate, 1 - gate) squared.
                d_in = np.concatenate([2 * dh * (h - new) * np.minimum(z, 1 - z) ** 2,
                                       2 * d_new * u * np.minimum(r, 1 - r) ** 2, d_new], axis=1)
                d_own = np.concatenate([d_in[:, : 2 * HIDDEN], d_new * r], axis=1)
                g[f"own_{way}"] += h.T @ d_own
                np.add.at(to_given, w.at[:, t], d_in)
                carried = dh * z + d_own @ own.T
            g[f"gate_{way}"] = to_given.sum(0)
            g[f"in_{way}"] = x.T @ to_given
            to_x += to_given @ self.p[f"in_{way}"].T
        np.add.at(g["word"], w.word, to_x[1:, :EMBED])
        np.add.at(g["gram"], w.gram, to_x[w.gram_of + 1, EMBED:])
        return g

    def score(self, s: TextSlice) -> np.ndarray:
        """The highest window score of each text."""
        w, best = Windows(s), np.full(s.n, -np.inf)
        if len(w.doc):
            np.maximum.at(best, w.doc, self.every_logit(w))
        return np.where(np.isfinite(best), 1 / (1 + np.exp(-np.clip(best, -700, None))), 0.0)


def fit(texts: list[str], labels: list[int]) -> Network:
    """Train on whole texts with labels 0 and 1."""
    net, order = Network(), np.random.default_rng(1)
    slices = [(Windows(s), np.array(labels[s.first : s.first + s.n])) for s in text_slices(pa.array(texts, pa.string()))]
    mean = {name: np.zeros_like(value) for name, value in net.p.items()}
    square = {name: np.zeros_like(value) for name, value in net.p.items()}
    step, epochs = 0, -(-STEPS * BATCH // max(1, len(texts)))
    for epoch in range(epochs):
        for w, label in [slices[k] for k in order.permutation(len(slices))]:
            if not len(w.doc):
                continue
            if epoch < epochs // 7:  # no window stands out yet
                chosen = order.permutation(len(w.doc))[: 4 * len(label)]
            else:
                ranked = np.lexsort((-net.every_logit(w), w.doc))
                chosen = order.permutation(ranked[np.unique(w.doc[ranked], return_index=True)[1]])
            for k in range(0, len(chosen), BATCH):
                few, keep = w.only(chosen[k : k + BATCH]), {}
                x = net.inputs(few)
                error = 1 / (1 + np.exp(-net.logits(x, few.at, keep))) - label[few.doc]
                grads = net.gradients(few, x, (error / len(error)).astype(np.float32), keep)
                step += 1
                rate = RATE * min(1, 2 * (1 - epoch / epochs))
                for name, g in grads.items():
                    g = g + DECAY * net.p[name]
                    mean[name] += 0.1 * (g - mean[name])
                    square[name] += 0.01 * (g * g - square[name])
                    net.p[name] -= (rate * mean[name] / (1 - 0.9**step) / (np.sqrt(square[name] / (1 - 0.99**step)) + 1e-6)).astype(np.float32)
    return net


def train(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "toxic") -> Network:
    """Fit the network to a bounded sample of the labelled texts.

    At most ``MAX_PER_CLASS`` texts of each label are read. Labelled texts of more than
    ``MAX_CHARS`` characters are left out of the sample; texts to score may have any length.
    """
    known = labels.select(labels[id_col].alias("_id"), labels[label_col].alias("label")).dropna()
    picked = known.where("label = 1").orderBy(F.xxhash64("_id"), "_id").limit(MAX_PER_CLASS) \
        .unionByName(known.where("label = 0").orderBy(F.xxhash64("_id"), "_id").limit(MAX_PER_CLASS))
    texts = docs.select(docs[id_col].alias("_id"), docs[text_col].alias("text")).where(F.length("text") <= MAX_CHARS)
    sample = texts.join(F.broadcast(picked), "_id").select("_id", "text", "label").orderBy(F.xxhash64("_id"), "_id", "text").limit(2 * MAX_PER_CLASS).toPandas()
    return fit(sample["text"].tolist(), sample["label"].tolist())


def toxicity(text: Column, net: Network) -> Column:
    """The score of each whole text, from 0 to 1."""

    @arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        parts = [net.score(s) for s in text_slices(texts)]
        return pa.array(np.concatenate(parts) if parts else [], pa.float64())

    return score(text)


def drop_toxic(docs: DataFrame, net: Network, text_col: str = "text") -> DataFrame:
    """The rows whose text scores below ``REJECT_AT``."""
    return docs.where(toxicity(docs[text_col], net) < REJECT_AT)
