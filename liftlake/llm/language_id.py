"""Label the language of every word with a linear-chain conditional random field."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from liftlake.llm.columns import apart
from liftlake.llm.textarrays import IS_MARK, Chunk, chunks, mix
from liftlake.plans.workspace import pin

#: The model is fitted on about this many documents of each language, none longer than MAX_TRAINING_BYTES.
TRAINING_DOCUMENTS = 150
MAX_TRAINING_BYTES = 20_000
FEATURE_BITS = 17
#: Words are labelled in blocks that see some words on both sides; labels further away hardly matter.
BLOCK, CONTEXT = 64, 16
UNKNOWN = "und"


def word_features(chunk: Chunk, starts: np.ndarray, ends: np.ndarray, lexicon: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Features of words and the word each belongs to: affixes, inner n-grams and the word itself if the lexicon has it."""
    hashes, words = chunk.hasher(), np.arange(len(starts))
    shift = np.uint64(64 - FEATURE_BITS)
    found, owners = [], []

    def add(kind: int, begin: np.ndarray, end: np.ndarray, owner: np.ndarray) -> None:
        found.append((mix(hashes(begin, end) + np.uint64(kind)) >> shift).astype(np.int64))
        owners.append(owner)

    for size in (1, 2, 3, 4):
        add(size, starts, np.minimum(starts + size, ends), words)
        add(10 + size, np.maximum(ends - size, starts), ends, words)
    for size in (2, 3):
        counts = np.maximum(0, ends - starts - size + 1)
        owner = np.repeat(words, counts)
        begin = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts) + starts[owner]
        add(20 + size, begin, begin + size, owner)
    if len(lexicon):
        whole = hashes(starts, ends)
        at = np.minimum(np.searchsorted(lexicon, whole), len(lexicon) - 1)
        known = np.flatnonzero(lexicon[at] == whole)
        found.append(at[known] + (1 << FEATURE_BITS))
        owners.append(known)
    return np.concatenate(found), np.concatenate(owners)


def marginals(scores: np.ndarray, lengths: np.ndarray, transitions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Forward-backward over many chains at once: the probability of each label, and the expected transitions.

    ``scores`` has a chain, a place and a label on its axes; a chain ends after its length.
    """
    chains, places, labels = scores.shape
    local = np.exp(scores - scores.max(2, keepdims=True))
    step = np.exp(transitions)
    forward, backward = np.empty_like(local), np.ones_like(local)
    forward[:, 0] = local[:, 0] / local[:, 0].sum(1, keepdims=True)
    for i in range(1, places):
        now = (forward[:, i - 1] @ step) * local[:, i]
        forward[:, i] = now / now.sum(1, keepdims=True)
    for i in range(places - 2, -1, -1):
        now = (local[:, i + 1] * backward[:, i + 1]) @ step.T
        backward[:, i] = np.where((lengths > i + 1)[:, None], now / now.sum(1, keepdims=True), 1)
    found = forward * backward
    found /= found.sum(2, keepdims=True)
    pairs = np.zeros((labels, labels))
    for i in range(1, places):
        both = forward[:, i - 1, :, None] * step * (local[:, i] * backward[:, i])[:, None, :]
        both /= both.sum((1, 2), keepdims=True)
        pairs += both[lengths > i].sum(0)
    return found, pairs


class Model:
    """Weights of features and of transitions between the labels."""

    def __init__(self, labels: list[str], lexicon: np.ndarray):
        self.labels, self.lexicon = labels, lexicon
        self.features = np.zeros(((1 << FEATURE_BITS) + len(lexicon), len(labels)), np.float32)
        self.transitions = np.zeros((len(labels), len(labels)), np.float32)

    def scores(self, features: np.ndarray, owners: np.ndarray, words: int) -> np.ndarray:
        held = self.features[features]
        return np.stack([np.bincount(owners, held[:, k], words) for k in range(len(self.labels))], 1).astype(np.float32)

    def fit(self, texts: list[str], languages: list[str], rounds: int = 40, rate: float = 0.3, seed: int = 0) -> None:
        """Maximise the likelihood of code-switched chains, joined from short runs of the texts' words."""
        rng = np.random.default_rng(seed)
        chunk = next(chunks(pa.array(texts), size=1 << 62, breaks=IS_MARK))
        hashes = chunk.word_hashes()
        _, first, word = np.unique(hashes, return_index=True, return_inverse=True)
        features, owners = word_features(chunk, chunk.starts[first], chunk.ends[first], self.lexicon)
        label = np.array([self.labels.index(x) for x in languages])[chunk.word_texts]
        # Runs of 8 to 40 words in random order: labels switch inside a chain as they do in mixed texts.
        cuts = np.cumsum(rng.integers(8, 41, len(word) // 8 + 1))
        runs = np.split(np.arange(len(word)), cuts[cuts < len(word)])
        order = np.concatenate([runs[i] for i in rng.permutation(len(runs))])
        order = order[: max(1, len(order) // BLOCK) * BLOCK]
        chains = order.reshape(-1, min(BLOCK, len(order)))
        lengths = np.full(len(chains), chains.shape[1])
        gold = np.eye(len(self.labels), dtype=np.float32)[label[chains]]
        switches = np.einsum("cia,cib->ab", gold[:, :-1], gold[:, 1:])
        past, past_switches = np.full_like(self.features, 1e-6), np.full_like(self.transitions, 1e-6)
        for _ in range(rounds):
            scores = self.scores(features, owners, len(first))
            expected, pairs = marginals(scores[word[chains]], lengths, self.transitions)
            missing = (gold - expected).reshape(-1, len(self.labels))
            by_word = np.stack([np.bincount(word[chains].ravel(), missing[:, k], len(first)) for k in range(len(self.labels))], 1)
            slope = np.stack([np.bincount(features, by_word[owners, k], len(self.features)) for k in range(len(self.labels))], 1)
            slope = slope / len(order) - 1e-6 * self.features
            past += slope**2
            self.features += (rate * slope / np.sqrt(past)).astype(np.float32)
            slope = (switches - pairs) / len(order) - 1e-4 * self.transitions
            past_switches += slope**2
            self.transitions += (rate * slope / np.sqrt(past_switches)).astype(np.float32)

    def predict(self, chunk: Chunk) -> np.ndarray:
        """For each text and label, the expected number of words in that language."""
        total = np.zeros((chunk.texts, len(self.labels)))
        if not len(chunk.starts):
            return total
        _, first, word = np.unique(chunk.word_hashes(), return_index=True, return_inverse=True)
        scores = self.scores(*word_features(chunk, chunk.starts[first], chunk.ends[first], self.lexicon), len(first))
        blocks = -(-chunk.counts // BLOCK)
        texts = np.repeat(np.arange(chunk.texts), blocks)
        begin = chunk.word_offsets[texts] + BLOCK * (np.arange(blocks.sum()) - np.repeat(np.cumsum(blocks) - blocks, blocks))
        end = np.minimum(begin + BLOCK, chunk.word_offsets[texts + 1])
        low = np.maximum(begin - CONTEXT, chunk.word_offsets[texts])
        high = np.minimum(end + CONTEXT, chunk.word_offsets[texts + 1])
        places = low[:, None] + np.arange(BLOCK + 2 * CONTEXT)
        found, _ = marginals(scores[word[np.minimum(places, high[:, None] - 1)]], high - low, self.transitions)
        own = (places >= begin[:, None]) & (places < end[:, None])
        np.add.at(total, texts, (found * own[:, :, None]).sum(1))
        return total


#: So many language names are sent to all tasks, rather than all texts to the tasks of their language.
MAX_BROADCAST_LANGUAGES = 100_000


def fit_language_model(labelled: DataFrame) -> Model:
    """Fit the field on a bounded, repeatable sample of rows with text and lang.

    About TRAINING_DOCUMENTS documents of each language are drawn by hash from those of up to MAX_TRAINING_BYTES.
    The lexicon holds the words found in two or more of them.
    """
    usable = labelled.select("text", "lang").filter("lang IS NOT NULL AND text IS NOT NULL").filter(F.octet_length("text") <= MAX_TRAINING_BYTES)
    draw = F.pmod(F.xxhash64("text"), F.lit(1 << 30)) / float(1 << 30)
    sizes = pin(usable.groupBy("lang").agg(F.count("*").alias("_n")), "languages")
    if sizes.count() <= MAX_BROADCAST_LANGUAGES:
        sizes = F.broadcast(sizes)
    drawn = usable.join(sizes, "lang").filter(draw * F.col("_n") < TRAINING_DOCUMENTS).distinct()
    rows = sorted(drawn.select(F.lower("text").alias("text"), "lang").collect())
    labels = sorted({r["lang"] for r in rows})
    if not labels:
        return Model([], np.zeros(0, np.uint64))
    chunk = next(chunks(pa.array([r["text"] for r in rows]), size=1 << 62, breaks=IS_MARK))
    pairs = np.unique(np.stack([chunk.word_hashes(), chunk.word_texts.astype(np.uint64)], 1), axis=0)
    words, texts = np.unique(pairs[:, 0], return_counts=True)
    model = Model(labels, words[texts > 1])
    if len(chunk.starts):
        model.fit([r["text"] for r in rows], [r["lang"] for r in rows])
    return model


@apart("text")
def predict_languages(documents: DataFrame, model: Model) -> DataFrame:
    """Add lang_pred and score to the documents: the language of most words of the whole text, and its share.

    Each word counts with the probability of its label, so code-switched texts get a score well below 1.  Texts
    that are null or without letters are "und" with score 0, as are all if the model saw no language.
    """

    @F.arrow_udf("struct<lang_pred: string, score: double>")
    def predict(texts: pa.Array) -> pa.Array:
        names, shares = [], []
        for chunk in chunks(texts, breaks=IS_MARK):
            total = model.predict(chunk)
            best = total.argmax(1)
            names += [model.labels[k] for k in best]
            shares.append(total[np.arange(len(best)), best] / np.maximum(total.sum(1), 1e-9))
        held = np.minimum(np.concatenate(shares or [np.zeros(0)]), 1.0)
        return pa.StructArray.from_arrays([pa.array(names, pa.string()), pa.array(held)], ["lang_pred", "score"])

    readable = F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False)) & F.lit(bool(model.labels))
    found = predict(F.lower("text")) if model.labels else F.struct(F.lit(UNKNOWN).alias("lang_pred"), F.lit(0.0).alias("score"))
    return documents.withColumn("_found", found).withColumns(
        {
            "lang_pred": F.when(readable, F.col("_found.lang_pred")).otherwise(UNKNOWN),
            "score": F.when(readable, F.col("_found.score")).otherwise(0.0),
        }
    ).drop("_found")
