"""The toxicity classifier: word and character inputs, overlapping windows, and training.

A word enters the network as its own embedding beside the pooled embeddings of its character
n-grams, so unseen spellings of a known stem still count. A text is as toxic as its worst window.
"""

from __future__ import annotations

import json
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import asdict, dataclass
from io import BytesIO

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from coplay.llm.arrays import as_binaries, bounds_of, flat_bytes, ranges
from coplay.llm.recurrent import Adam, Weights, initial_weights, run_network, sigmoid
from coplay.llm.words import LOWERED_ALPHANUMERICS, Words

# The bytes of a character n-gram, the marks of a word's start and end included.
GRAM_BYTES = (3, 4, 5, 6, 7, 8)

# The standard errors by which a word or n-gram must lean to toxic texts to start with evidence.
_CONFIDENCE = 4.0

_WINDOWS_AT_ONCE = 512
_TEXTS_AT_ONCE = 500
_WORDS_AT_ONCE = 20_000


@dataclass(frozen=True)
class Design:
    """The sizes of the model and the course of its training.

    Attributes:
        window, stride: The words of a window, and those from one window's start to the next.
        embedding, hidden: The numbers per word or n-gram, and the units per direction.
        words, grams: The most words and n-grams that get an embedding.
        steps, batch, rate: The updates, the texts of either class in each, and the first rate.
    """

    window: int = 80
    stride: int = 60
    embedding: int = 8
    hidden: int = 16
    words: int = 50_000
    grams: int = 4_000
    steps: int = 250
    batch: int = 16
    rate: float = 0.02
    seed: int = 0

    def __post_init__(self) -> None:
        if not 0 < self.stride < self.window:
            raise ValueError("windows must overlap: 0 < stride < window")


@dataclass(frozen=True)
class _Embedding:
    """A vector for each of the ``known`` words or n-grams."""

    known: pa.Array
    vectors: np.ndarray

    @classmethod
    def from_evidence(
        cls, chosen: pa.Table, size: int, weight: float = 1.0
    ) -> _Embedding:
        """Vectors of zeros, but for the weighted ``evidence`` of each ``key`` in the first place.

        Few labels cannot teach a vector for each rare word from a random start.
        """
        vectors = np.zeros((len(chosen), size), np.float32)
        vectors[:, 0] = weight * chosen["evidence"].to_numpy()
        return cls(chosen["key"].combine_chunks(), vectors)

    def find(self, keys: pa.Array | np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The places of the known ones among ``keys``, and the rows of their vectors."""
        rows = pc.index_in(keys, self.known)
        places = pc.indices_nonzero(rows.is_valid()).cast(pa.int64())
        return places.to_numpy(), rows.drop_null().to_numpy()


def _grams(
    words: pa.Array, sizes: Sequence[int]
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each size, the word of every n-gram, and its bytes packed into one integer."""
    mark, nothing = (pa.scalar(value, words.type) for value in (b" ", b""))
    content, bounds = flat_bytes(
        pc.binary_join_element_wise(mark, words, mark, nothing)
    )
    word = np.repeat(np.arange(len(words), dtype=np.int32), np.diff(bounds))
    packed = content.astype(np.uint64)
    for size in range(2, max(sizes) + 1):
        packed = packed[:-1] << 8 | content[size - 1 :]
        if size in sizes:
            whole = np.flatnonzero(word[: 1 - size] == word[size - 1 :])
            yield word[whole], packed[whole]


@dataclass(frozen=True)
class _Inputs:
    """The ``vectors`` of distinct words, then one of zeros, and the embeddings that made them."""

    vectors: np.ndarray
    sources: list[tuple[_Embedding, np.ndarray, np.ndarray]]

    def descend(self, gradient: np.ndarray) -> None:
        """Subtract a gradient of ``vectors`` from the embeddings behind them."""
        halves = np.hsplit(gradient * (1 - self.vectors**2), 2)
        for (embedding, words, rows), half in zip(self.sources, halves):
            np.subtract.at(embedding.vectors, rows, half[words])


@dataclass(frozen=True)
class ToxicityModel:
    """A trained classifier. Its size is fixed by its design: about 3 MB by default."""

    design: Design
    words: _Embedding
    grams: _Embedding
    weights: Weights

    @classmethod
    def fit(cls, texts: pa.Array, toxic: np.ndarray, design: Design) -> ToxicityModel:
        """Train on texts and their 0/1 labels. Texts without words are left out.

        Only a text's worst window is trained: the best sign of a toxic text, and the likeliest
        false alarm of a clean one. Without texts of both classes, all scores are one half.
        """
        random = np.random.default_rng(design.seed)
        evidence = (0, design.embedding)
        weights = initial_weights(2 * design.embedding, design.hidden, random, evidence)
        model = cls(design, *_first_embeddings(texts, toxic, design), weights)
        has_words = pc.match_substring_regex(texts, "[[:alnum:]]|[^[:ascii:]]")
        worded = random.permutation(np.flatnonzero(has_words))
        optimiser = Adam(weights)
        classes = [worded[toxic[worded] == label] for label in (0, 1)]
        fewest = min(map(len, classes))
        for step in range(design.steps if fewest else 0):
            turn = step * design.batch + np.arange(design.batch)
            drawn = np.concatenate([own.take(turn, mode="wrap") for own in classes])
            inputs, worst = model._worst_windows(texts, drawn)
            logits, backward = run_network(weights, inputs.vectors[worst], worst >= 0)
            errors = (sigmoid(logits) - toxic[drawn]).astype(np.float32)
            gradients, d_inputs = backward(errors / len(drawn))
            rate = design.rate * (1 - step / design.steps)
            optimiser.step(gradients, rate)
            # From texts that they have seen before, the embeddings would only learn them by heart.
            if turn[-1] < fewest:
                d_vectors = np.zeros_like(inputs.vectors)
                np.add.at(d_vectors, worst, d_inputs)
                inputs.descend(rate * d_vectors)
        return model

    def to_bytes(self) -> bytes:
        """The model as a NumPy archive of plain arrays, so that loading it runs no code."""
        content, (letters, word_bounds) = BytesIO(), flat_bytes(self.words.known)
        np.savez_compressed(
            content,
            design=json.dumps(asdict(self.design)),
            letters=letters,
            word_bounds=word_bounds,
            word_vectors=self.words.vectors,
            grams=self.grams.known.to_numpy(),
            gram_vectors=self.grams.vectors,
            **self.weights,
        )
        return content.getvalue()

    @classmethod
    def from_bytes(cls, content: bytes) -> ToxicityModel:
        """The inverse of :meth:`to_bytes`."""
        arrays = dict(np.load(BytesIO(content), allow_pickle=False))
        design = Design(**json.loads(arrays.pop("design").item()))
        known = as_binaries(arrays.pop("letters"), arrays.pop("word_bounds"))
        words = _Embedding(known, arrays.pop("word_vectors"))
        grams = _Embedding(pa.array(arrays.pop("grams")), arrays.pop("gram_vectors"))
        return cls(design, words, grams, weights=arrays)

    def score(self, texts: pa.Array) -> np.ndarray:
        """Each text's highest probability over all its windows; 0 for a text without words."""
        words = _split(texts)
        windows, bounds = self._windows(words)
        logits = self._logits(self._inputs(words.distinct), windows)
        scores = np.zeros(len(texts))
        worded = np.diff(bounds) > 0
        scores[worded] = sigmoid(np.maximum.reduceat(logits, bounds[:-1][worded]))
        return scores

    def _worst_windows(
        self, texts: pa.Array, drawn: np.ndarray
    ) -> tuple[_Inputs, np.ndarray]:
        """The inputs of some texts, and as (step, text) the codes of their highest windows."""
        once, places = np.unique(drawn, return_inverse=True)
        words = _split(texts.take(once))
        inputs, (windows, bounds) = self._inputs(words.distinct), self._windows(words)
        logits = np.split(self._logits(inputs, windows), bounds[1:-1])
        return inputs, windows[bounds[:-1] + [own.argmax() for own in logits]][places].T

    def _inputs(self, distinct: pa.Array) -> _Inputs:
        found = [
            (word, *self.grams.find(packed))
            for word, packed in _grams(distinct, GRAM_BYTES)
        ]
        spelt = np.concatenate([word[places] for word, places, _ in found])
        sources = [
            (self.words, *self.words.find(distinct)),
            (self.grams, spelt, np.concatenate([rows for _, _, rows in found])),
        ]
        sums = [
            np.bincount(words, column[rows], len(distinct) + 1)
            for embedding, words, rows in sources
            for column in embedding.vectors.T
        ]
        return _Inputs(np.tanh(np.stack(sums, axis=1, dtype=np.float32)), sources)

    def _windows(self, words: Words) -> tuple[np.ndarray, np.ndarray]:
        """The word codes of all windows, with -1 beyond a short text, and each text's bounds."""
        window = self.design.window
        stride = self.design.stride
        sizes = np.diff(words.bounds)
        last_start = np.maximum(sizes - window, 0)
        counts = (sizes > 0) + (last_start + stride - 1) // stride
        text = np.repeat(np.arange(len(sizes)), counts)
        starts = np.minimum(ranges(0 * counts, counts) * stride, last_start[text])
        places = starts[:, None] + np.arange(window)
        codes = words.codes.take(words.bounds[text, None] + places, mode="clip")
        return np.where(places < sizes[text, None], codes, -1), bounds_of(counts)

    def _logits(self, inputs: _Inputs, windows: np.ndarray) -> np.ndarray:
        logits = np.empty(len(windows))
        for start in range(0, len(windows), _WINDOWS_AT_ONCE):
            some = slice(start, start + _WINDOWS_AT_ONCE)
            codes = windows[some].T
            logits[some], _ = run_network(
                self.weights, inputs.vectors.take(codes, 0), codes >= 0
            )
        return logits


def _split(texts: pa.Array) -> Words:
    """Lower-case runs of letters and digits, without the quotes and signs of any script."""
    words = Words.split(texts, LOWERED_ALPHANUMERICS)
    lowered = pc.utf8_lower(words.distinct.cast(pa.large_string()))
    bare = pc.replace_substring_regex(
        lowered, r"[\p{P}\p{Z}\p{C}]", ""
    ).dictionary_encode()
    codes = bare.indices.to_numpy()[words.codes]
    return Words(bare.dictionary.cast(pa.large_binary()), codes, words.bounds)


def _first_embeddings(
    texts: pa.Array, toxic: np.ndarray, design: Design
) -> tuple[_Embedding, _Embedding]:
    """The untrained embeddings of words and of n-grams, counted a portion at a time."""
    portions = (
        slice(at, at + _TEXTS_AT_ONCE)
        for at in range(0, len(texts) + 1, _TEXTS_AT_ONCE)
    )
    of_words = _totals(_word_counts(texts[some], toxic[some]) for some in portions)
    usual = (of_words["toxic"].to_numpy().sum() + 1) / (
        of_words["seen"].to_numpy().sum() + 2
    )
    by_size = (
        _most_telling(_gram_counts(of_words, n), usual, design.grams)
        for n in GRAM_BYTES
    )
    grams = _most_telling(pa.concat_tables(by_size), usual, design.grams)
    return (
        _Embedding.from_evidence(
            _most_telling(of_words, usual, design.words), design.embedding
        ),
        # The n-grams of all sizes tell the same about a stem, so they share its evidence.
        _Embedding.from_evidence(grams, design.embedding, weight=1 / len(GRAM_BYTES)),
    )


def _most_telling(counts: pa.Table, usual: float, most: int) -> pa.Table:
    """The keys with the most ``evidence``, and after them those that are ``seen`` most often.

    The evidence is the excess of the ``toxic`` share over the usual one, by Wilson's lower bound.
    """
    counts = counts.select(["key", "toxic", "seen"]).filter(
        pc.greater(counts["seen"], 1)
    )
    toxic = counts["toxic"].to_numpy()
    seen = counts["seen"].to_numpy()
    z = _CONFIDENCE
    margin = z * np.sqrt(toxic * (seen - toxic) / seen + z**2 / 4)
    evidence = np.maximum(
        (toxic + z**2 / 2 - margin) / (seen + z**2) - usual, 0
    ) / (1 - usual)
    return counts.append_column("evidence", [evidence]).take(
        np.lexsort([-seen, -evidence])[:most]
    )


def _word_counts(texts: pa.Array, toxic: np.ndarray) -> pa.Table:
    """For each word as ``key``, the ``toxic`` texts and all texts in which it is ``seen``."""
    words = _split(texts)
    size = len(words.distinct)
    text = np.repeat(np.arange(len(texts)), np.diff(words.bounds))
    text, word = np.divmod(pc.unique(text * size + words.codes).to_numpy(), size)
    counts = {
        "toxic": np.bincount(word, toxic[text]).astype(np.int64),
        "seen": np.bincount(word),
    }
    return pa.table({"key": words.distinct, **counts})


def _gram_counts(of_words: pa.Table, size: int) -> pa.Table:
    """For each n-gram of one size, the summed counts of the words that hold it."""
    starts = range(0, len(of_words) + 1, _WORDS_AT_ONCE)
    return _totals(
        _totals([portion.drop_columns("key").take(words).add_column(0, "key", [keys])])
        for portion in (of_words[start : start + _WORDS_AT_ONCE] for start in starts)
        for words, keys in _grams(portion["key"].combine_chunks(), [size])
    )


def _totals(counts: Iterable[pa.Table]) -> pa.Table:
    groups = pa.concat_tables(counts).group_by("key", use_threads=False)
    sums = groups.aggregate([("toxic", "sum"), ("seen", "sum")])
    return sums.rename_columns(["key", "toxic", "seen"])
