"""Toxicity scores from a support vector machine with a gap-weighted subsequence kernel.

The kernel compares two words by the letter triples they share, in order but not necessarily side by side; every letter
that a triple spans costs a factor. Inflected, stretched or interrupted insults (`id-i.ot`, `idiooot`) therefore stay
close to the plain ones. A Nyström map turns the kernel values between a word and a few dozen landmarks into a vector
on which a linear machine works. Every distinct word is scored once per worker.

Some texts are toxic by a phrase whose words are harmless alone. So the same idea is applied to whole words: further
landmarks are short sequences of words, which may have other words in between. They are learnt from the toxic texts that
no single word gives away. A text is as toxic as its worst word or phrase.
"""

from __future__ import annotations

from collections import Counter
from dataclasses import dataclass, field, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from featherlens.llm.hashing import BASE, U, Words, mix, range_hash, text_slices
from featherlens.llm.tables import free_name, read
from featherlens.llm.tokens import KnownHashes
from featherlens.session import ship_package, stored

DECAY = np.float32(0.6)
LANDMARKS, LONGEST_LANDMARK = 40, 6
#: Further landmarks: the commonest clean words that look like an insult.
CLEAN_LANDMARKS = 12
#: Longer words are scored in overlapping windows of so many bytes.
LONGEST_WORD = 24
#: Labelled documents that the model is fitted on, at most: clean ones, toxic ones.
SAMPLE = (3000, 1500)
WITNESSES = 3
#: Word sequences that are compared between the classes when phrases are learnt, and phrases learnt, at most.
MOST_SEQUENCES, PHRASES = 100_000, 100
#: Evidence that a phrase needs, as the logarithm of how unlikely its documents would be toxic by chance.
EVIDENCE = 20
THRESHOLD = 0.7
MOST_WORDS = 2_000_000
#: Bytes that may interrupt a word without changing what a reader sees.
MARKS = bytes(b for b in range(128) if not chr(b).isalnum())


def spoken_words(words: Words, data: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(starts, ends, text index) of words as a reader sees them.

    Letters joined by punctuation without a space are one word, and so are single letters set apart by single spaces.
    """
    if not len(words.starts):
        return words.starts, words.ends, words.text
    spaces = np.concatenate([[0], np.cumsum(data <= 32)])
    gap = spaces[words.starts[1:]] - spaces[words.ends[:-1]]
    single = words.ends - words.starts == 1
    new = np.ones(len(words.starts), dtype=bool)
    new[1:] = (words.text[1:] != words.text[:-1]) | (gap > 1) | ((gap == 1) & ~(single[1:] & single[:-1]))
    first = np.flatnonzero(new)
    return words.starts[first], words.ends[np.append(first[1:], len(new)) - 1], words.text[first]


def letters(words: list[bytes], width: int, blank: int) -> np.ndarray:
    """Words as rows of byte codes, filled up with `blank`."""
    rows = np.frombuffer(b"".join(w.ljust(width, b"\0") for w in words), np.uint8).reshape(len(words), width).copy()
    rows[rows == 0] = blank
    return rows


def subsequence_kernel(s: np.ndarray, t: np.ndarray) -> np.ndarray:
    """Weight of the common letter triples of word s[n] and word t[n, m] (or t[0, m]), unnormalised."""
    width = t.shape[2]
    span = np.arange(width)
    gaps = np.where(span[:, None] < span, DECAY ** (span - span[:, None] + 1).clip(0).astype(np.float32), 0).astype(np.float32)
    shape = (len(s), t.shape[1], width)
    one, two = np.zeros(shape, np.float32), np.zeros(shape, np.float32)
    total = np.zeros(shape[:2], np.float32)
    for k in range(s.shape[1]):
        hit = (t == s[:, k, None, None]).astype(np.float32)
        total += np.einsum("nmw,nmw->nm", hit, two) * DECAY**2
        two = DECAY * two + (hit * one) @ gaps
        one = DECAY * one + hit @ gaps
    return total


def similarity(words: list[bytes], landmarks: np.ndarray, norms: np.ndarray) -> np.ndarray:
    """Kernel values between words and landmarks, scaled so that a word's value with itself is 1."""
    out = np.zeros((len(words), len(landmarks)), np.float32)
    length = np.fromiter(map(len, words), np.int64, len(words))
    order = np.argsort(length, kind="stable")
    for at in range(0, len(words), 2048):
        part = order[at:at + 2048]
        s = letters([words[k] for k in part], max(int(length[part[-1]]), 1), 1)
        own = subsequence_kernel(s, np.where(s == 1, 2, s)[:, None, :])[:, 0]
        out[part] = subsequence_kernel(s, landmarks[None]) / np.sqrt(np.maximum(own, 1e-12))[:, None] / norms
    return out


def windows(word: bytes) -> list[bytes]:
    """A word in pieces that the kernel can take, each overlapping the next by half."""
    half = LONGEST_WORD // 2
    return [word[k:k + LONGEST_WORD] for k in range(0, max(len(word) - half, 1), half)]


def closest_windows(words: list[bytes], codes: np.ndarray, norms: np.ndarray) -> tuple[np.ndarray, list[bytes]]:
    """How close each word comes to a landmark, and the piece of the word that does."""
    pieces = [windows(word) for word in words]
    near = similarity([p for ps in pieces for p in ps], codes, norms).max(axis=1)
    first = np.cumsum([0, *map(len, pieces)])
    best = [a + int(near[a:b].argmax()) for a, b in zip(first[:-1], first[1:], strict=True)]
    return near[best], [pieces[k][at - first[k]] for k, at in enumerate(best)]


def sequences(words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(first word, last word, hash) of all words, pairs with up to two words in between, and three words in a row.

    Other words inside a pair do not change its hash. No sequence reaches into another text.
    """
    one = words.hashes
    found = [(0, mix(one))]
    found += [(gap, mix(one[:-gap] * U(BASE) + one[gap:])) for gap in (1, 2, 3)]
    found.append((2, mix(found[1][1][:-1] * U(BASE) + one[2:])))
    first = [np.flatnonzero(words.text[:len(hashes)] == words.text[reach:reach + len(hashes)]) for reach, hashes in found]
    return (np.concatenate(first), np.concatenate([at + reach for at, (reach, _) in zip(first, found, strict=True)]),
            np.concatenate([hashes[at] for at, (_, hashes) in zip(first, found, strict=True)]))


def places(keys: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """The place of each hash in the sorted `keys`, -1 for others."""
    at = np.minimum(np.searchsorted(keys, hashes), max(len(keys) - 1, 0))
    return np.where(keys[at] == hashes, at, -1) if len(keys) else np.full(len(hashes), -1)


@dataclass
class ToxicityModel:
    """A fitted model; plain arrays of a few kilobytes, so it travels with a task."""

    landmarks: np.ndarray
    norms: np.ndarray
    weights: np.ndarray
    bias: float
    slope: float
    offset: float
    #: Hashes of the phrases, in ascending order, and how far each takes a text towards the toxic side.
    phrases: np.ndarray = field(default_factory=lambda: np.zeros(0, U))
    phrase_weights: np.ndarray = field(default_factory=lambda: np.zeros(0))

    def margins(self, words: list[bytes]) -> np.ndarray:
        """Signed distance of each word from the border between the classes."""
        pieces = [windows(word) for word in words]
        values = similarity([p for ps in pieces for p in ps], self.landmarks, self.norms) @ self.weights + self.bias
        first = np.cumsum([0, *map(len, pieces)])[:-1]
        return np.maximum.reduceat(values, first) if len(words) else values

    def text_margins(self, scorer: WordScorer, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Signed distance of each text's worst word or phrase from the border between the classes."""
        best, (*_, words) = scorer.best(data, offsets)
        if len(self.phrases) and len(words.hashes):
            first, _, hashes = sequences(words)
            at = places(self.phrases, hashes)
            np.maximum.at(best, words.text[first[at >= 0]], self.bias + self.phrase_weights[at[at >= 0]])
        return best

    def probability(self, margins: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-(self.slope * margins + self.offset)))


class WordScorer:
    """The highest value any word of a text reaches; keeps the value of every word a worker has met."""

    def __init__(self, score, empty: float):
        self.score, self.empty = score, empty
        self.known, self.values = KnownHashes(), np.zeros(0)

    def best(self, data: np.ndarray, offsets: np.ndarray):
        """Per text the highest value, and (text index, value, start, end) of all words as a reader sees them."""
        words = Words(data, offsets)
        starts, ends, text = spoken_words(words, data)
        hashes = range_hash(words.running, starts, ends) | U(1)
        if len(self.values) + len(hashes) > MOST_WORDS + len(hashes):
            self.known, self.values = KnownHashes(), np.zeros(0)
        codes = self.known.find(hashes)
        new = np.flatnonzero(codes < 0)
        if len(new):
            keys, first, back = np.unique(hashes[new], return_index=True, return_inverse=True)
            raw, at = words.lower.tobytes(), new[first]
            numbers = np.arange(len(self.values), len(self.values) + len(keys))
            found = self.score([raw[a:b].translate(None, MARKS)
                                for a, b in zip(starts[at].tolist(), ends[at].tolist(), strict=True)])
            self.values = np.concatenate([self.values, found])
            self.known.add(keys, numbers)
            codes[new] = numbers[back]
        values = self.values[codes]
        out = np.full(len(offsets) - 1, self.empty)
        np.maximum.at(out, text, values)
        return out, (text, values, starts, ends, words)


def letter_runs(sample: DataFrame) -> DataFrame:
    """part, toxic and clean: in how many documents of either class a run of 4 to 6 letters of a word occurs."""

    def counted(batches):
        seen = Counter(), Counter()
        for rows, data, offsets in text_slices(batches):
            words = Words(data, offsets)
            starts, ends, text = spoken_words(words, data)
            raw, labels = words.lower.tobytes(), rows.column(rows.schema.get_field_index("toxic")).to_pylist()
            edges = np.searchsorted(text, np.arange(len(offsets)))
            for k, label in enumerate(labels):
                own = {raw[a:b] for a, b in zip(starts[edges[k]:edges[k + 1]].tolist(), ends[edges[k]:edges[k + 1]].tolist(), strict=True)}
                seen[label].update({w[i:i + n] for w in own for n in range(4, LONGEST_LANDMARK + 1) for i in range(len(w) - n + 1)})
        parts = list(set(seen[0]) | set(seen[1]))
        for at in range(0, len(parts), 100_000):
            some = parts[at:at + 100_000]
            yield pa.record_batch({"part": pa.array(some, pa.binary()), "toxic": pa.array([seen[1][p] for p in some], pa.int64()),
                                   "clean": pa.array([seen[0][p] for p in some], pa.int64())})

    return (sample.mapInArrow(counted, "part binary, toxic long, clean long")
            .groupBy("part").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean")))


def choose_landmarks(sample: DataFrame) -> list[bytes]:
    """Letter runs that tell toxic documents from clean ones, the strongest first, no two much alike."""
    strength = F.col("toxic") * F.log((F.col("toxic") + 0.5) / (F.col("clean") * 4 + 0.5))
    ranked = (letter_runs(sample).filter("toxic >= 2 and toxic > 8 * clean")
              .select("part", (strength * F.length("part")).alias("strength"))
              .orderBy(F.desc("strength"), "part").limit(1500).toPandas())  # a few kilobytes
    chosen: list[bytes] = []
    for part in map(bytes, ranked["part"]):
        runs = {part[i:i + 3] for i in range(len(part) - 2)}
        if all(len(runs & {c[i:i + 3] for i in range(len(c) - 2)}) < 2 for c in chosen):
            chosen.append(part)
        if len(chosen) == LANDMARKS:
            break
    return chosen


def sequence_contexts(texts: DataFrame) -> DataFrame:
    """sequence, contexts: between how many different neighbouring words a word sequence stands, if there are five or more.

    Copies of one text count once this way.
    """

    def listed(batches):
        for _, data, offsets in text_slices(batches):
            words = Words(data, offsets)
            if len(words.hashes):
                first, last, hashes = sequences(words)
                around = np.concatenate([np.zeros(1, U), words.hashes, np.zeros(1, U)])
                found = np.unique(np.column_stack([hashes, mix(around[first] * U(BASE) + around[last + 2])]), axis=0).view(np.int64)
                yield pa.record_batch({"sequence": pa.array(found[:, 0]), "context": pa.array(found[:, 1])})

    return (texts.mapInArrow(listed, "sequence long, context long").distinct()
            .groupBy("sequence").agg(F.count("*").alias("contexts")).filter("contexts >= 5"))


def sequence_documents(texts: DataFrame, keys: np.ndarray) -> np.ndarray:
    """In how many texts each of the word sequences `keys` (sorted hashes) occurs."""

    def counted(batches):
        total = np.zeros(len(keys), np.int64)
        for _, data, offsets in text_slices(batches):
            words = Words(data, offsets)
            if len(words.hashes):
                first, _, hashes = sequences(words)
                at = places(keys, hashes)
                own = np.unique(words.text[first[at >= 0]] * len(keys) + at[at >= 0])
                total += np.bincount(own % len(keys), minlength=len(keys))
        some = np.flatnonzero(total)
        yield pa.record_batch({"place": pa.array(some), "texts": pa.array(total[some])})

    found = texts.mapInArrow(counted, "place long, texts long").groupBy("place").agg(F.sum("texts").alias("texts")).toPandas()
    out = np.zeros(len(keys), np.int64)
    out[found["place"].to_numpy(np.int64)] = found["texts"]
    return out


def with_phrases(model: ToxicityModel, sample: DataFrame) -> ToxicityModel:
    """The model with phrases learnt from the toxic texts of `sample` that it takes for clean."""

    def margins(sample: DataFrame, model: ToxicityModel) -> DataFrame:
        def measured(batches):
            scorer = WordScorer(model.margins, model.bias)
            for rows, data, offsets in text_slices(batches):
                yield pa.RecordBatch.from_arrays([*rows.columns, pa.array(model.text_margins(scorer, data, offsets))],
                                                 [*rows.schema.names, "margin"])

        return sample.mapInArrow(measured, StructType([*sample.schema.fields, StructField("margin", DoubleType())]))

    scored = stored(margins(sample, model), "measured-sample")
    missed = scored.filter((F.col("toxic") == 1) & (F.col("margin") < 0)).select("text")
    heads = sequence_contexts(missed).orderBy(F.desc("contexts"), "sequence").limit(MOST_SEQUENCES).toPandas()
    if heads.empty:
        return model
    order = np.argsort(heads["sequence"].to_numpy(np.int64).view(U))
    keys, toxic = heads["sequence"].to_numpy(np.int64).view(U)[order], heads["contexts"].to_numpy(float)[order]
    clean_texts = sample.filter("toxic = 0").select("text")
    clean = sequence_documents(clean_texts, keys)
    n_missed, n_clean = missed.count(), clean_texts.count()
    toxic = np.minimum(toxic, sequence_documents(missed, keys))
    share, own = n_missed / (n_missed + n_clean), toxic / (toxic + clean)
    evidence = toxic * np.log(own / share) + clean * np.log(np.maximum(1 - own, 1e-9) / max(1 - share, 1e-9))
    good = np.flatnonzero((evidence > EVIDENCE) & (toxic > 8 * clean))
    if not len(good):
        return model
    good = np.sort(good[np.lexsort((good, -evidence[good]))][:PHRASES])
    # Least squared hinge loss of a landmark that no other one resembles, with both classes of equal weight.
    t, c = toxic[good] * n_clean / n_missed, clean[good]
    model = replace(model, phrases=keys[good], phrase_weights=(t * (1 - model.bias) - c * (1 + model.bias)) / (t + c + 1))
    found = margins(sample, model).select("toxic", "margin").toPandas()  # one row for each document of the sample
    slope, offset = calibration(found["margin"].to_numpy(), found["toxic"].to_numpy())
    return replace(model, slope=slope, offset=offset)


def fit_toxicity(labelled: DataFrame) -> ToxicityModel:
    """Fit on doc_id, text, toxic (0 or 1): at most 3,000 clean and 1,500 toxic documents, taken by a hash of doc_id.

    A document is a bag of words and its label holds for its worst word only. The words closest to the landmarks stand
    for it when the machine is fitted; its margins are then turned into probabilities. Phrases are learnt last. Rows with another label or none
    are ignored. Without documents of both classes every text gets the share of toxic ones.
    """
    ship_package(labelled.sparkSession)
    rows = labelled.filter("toxic in (0, 1)").select(
        F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"), F.col("toxic").cast("int").alias("toxic"))
    order = [F.xxhash64(F.col("doc_id")), F.col("doc_id")]
    clean, toxic = (rows.filter(F.col("toxic") == label).orderBy(*order).limit(most) for label, most in enumerate(SAMPLE))
    sample = stored(clean.unionByName(toxic).repartition(8), "toxicity-sample")
    landmarks = choose_landmarks(sample)
    if not landmarks:
        share = sample.agg(F.avg("toxic")).first()[0] or 0.0
        chance = float(np.log(max(share, 1e-3) / max(1 - share, 1e-3)))
        return with_phrases(ToxicityModel(np.full((1, 3), 3, np.uint8), np.ones(1, np.float32), np.zeros(1, np.float32), -1.0, 0.0, chance), sample)
    codes, norms = _landmark_codes(landmarks)

    def witnesses(batches):
        scorer = WordScorer(lambda words: closest_windows(words, codes, norms)[0], 0.0)
        for rows, data, offsets in text_slices(batches):
            _, (text, values, starts, ends, words) = scorer.best(data, offsets)
            order = np.lexsort((-values, text))
            edges = np.searchsorted(text, np.arange(len(offsets)))
            for k, label in enumerate(rows.column(rows.schema.get_field_index("toxic")).to_pylist()):
                top = order[edges[k]:edges[k + 1]][:WITNESSES]
                found = [words.lower[starts[i]:ends[i]].tobytes().translate(None, MARKS) for i in top]
                pieces = closest_windows(found, codes, norms)[1] if found else []
                yield pa.record_batch({"toxic": pa.array([label], pa.int32()),
                                       "words": pa.array([pieces], pa.list_(pa.binary()))})

    bags = sample.mapInArrow(witnesses, "toxic int, words array<binary>").toPandas()
    bags = [(int(label), [bytes(w) for w in words]) for label, words in zip(bags["toxic"], bags["words"], strict=True)]
    alike = Counter(w for label, words in bags if not label for w in words if 3 <= len(w) <= LONGEST_LANDMARK)
    landmarks += [w for w, _ in sorted(alike.items(), key=lambda x: (-x[1], x[0])) if w not in landmarks][:CLEAN_LANDMARKS]
    return with_phrases(_fit(bags, *_landmark_codes(landmarks)), sample)


def _landmark_codes(landmarks: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Landmarks as rows of byte codes, and the norm of each under the kernel."""
    codes = letters(landmarks, LONGEST_LANDMARK, 3)
    return codes, np.sqrt(np.diag(subsequence_kernel(letters(landmarks, LONGEST_LANDMARK, 1), codes[None])))


def calibration(margins: np.ndarray, toxic: np.ndarray) -> tuple[float, float]:
    """Slope and offset that turn margins into probabilities, by logistic regression of the label."""
    toxic = toxic.astype(bool)
    goal = np.where(toxic, (toxic.sum() + 1) / (toxic.sum() + 2), 1 / ((~toxic).sum() + 2))
    line = np.array([1.0, 0.0])
    z = np.column_stack([margins, np.ones(len(margins))])
    for _ in range(50):
        p = 1 / (1 + np.exp(-z @ line))
        curve = z.T @ (z * (p * (1 - p))[:, None]) + 1e-3 * np.eye(2)
        line = line + np.linalg.solve(curve, z.T @ (goal - p) - 1e-3 * line)
    return float(line[0]), float(line[1])


def _fit(bags: list[tuple[int, list[bytes]]], codes: np.ndarray, norms: np.ndarray) -> ToxicityModel:
    among = subsequence_kernel(np.where(codes == 3, 1, codes), codes[None]) / norms / norms[:, None]
    values, vectors = np.linalg.eigh(among.astype(float))
    nystroem = vectors / np.sqrt(np.maximum(values, 1e-3)) @ vectors.T
    words = [w for _, bag in bags for w in bag]
    owner = np.repeat(np.arange(len(bags)), [len(bag) for _, bag in bags])
    label = np.array([1.0 if toxic else -1.0 for toxic, _ in bags])
    x = np.column_stack([similarity(words, codes, norms) @ nystroem, np.ones(len(words))])
    cost = np.where(label > 0, 0.5 / max((label > 0).sum(), 1), 0.5 / max((label < 0).sum(), 1)) * len(bags)
    first = np.append(True, owner[1:] != owner[:-1]) if len(owner) else np.zeros(0, bool)
    stands = first | (label[owner] < 0)  # the closest word of a toxic document, every witness of a clean one
    w = np.zeros(x.shape[1])
    for _ in range(20):  # Newton steps of the squared hinge loss; the worst word of a toxic document is chosen anew each time
        y = label[owner]
        inside = stands & (y * (x @ w) < 1)
        xs, c = x[inside], cost[owner][inside]
        w = np.linalg.solve(xs.T @ (xs * c[:, None]) + np.eye(len(w)), xs.T @ (c * y[inside]))
        margin = x @ w
        best = np.full(len(bags), -np.inf)
        np.maximum.at(best, owner, margin)
        stands = (y < 0) | (margin == best[owner])
    best = np.where(np.isfinite(best), best, w[-1])
    slope, offset = calibration(best, label > 0)
    return ToxicityModel(codes, norms, (nystroem @ w[:-1]).astype(np.float32), float(w[-1]), slope, offset)


def toxicity_scores(docs: DataFrame, model: ToxicityModel, score: str = "score") -> DataFrame:
    """Every row with its score (0 to 1) in the column `score`; a null or empty text scores as one without insults.

    Columns of the input stay; one that is named like the score is replaced.
    """
    docs = docs.drop(score)
    measured = free_name(docs, "measured_text")

    def scored(batches):
        scorer = WordScorer(model.margins, model.bias)
        for rows, data, offsets in text_slices(batches, measured):
            best = model.text_margins(scorer, data, offsets)
            kept = rows.drop_columns([measured])
            yield pa.RecordBatch.from_arrays([*kept.columns, pa.array(model.probability(best))],
                                             [*kept.schema.names, score])

    ship_package(docs.sparkSession)
    schema = StructType([*docs.schema.fields, StructField(score, DoubleType())])
    return docs.withColumn(measured, F.coalesce("text", F.lit(""))).mapInArrow(scored, schema)


def held_out(doc_id: str) -> Column:
    """A third of all documents, never learnt from."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % 3 == 1


def labelled_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """doc_id, text, toxic of the labelled documents that may be learnt from."""
    labels = read(spark, base_dir, "labels").select("doc_id", "toxic").filter(~held_out("doc_id"))
    order = [F.xxhash64("doc_id"), F.col("doc_id")]
    clean, toxic = (labels.filter(F.col("toxic") == label).orderBy(*order).limit(most) for label, most in enumerate(SAMPLE))
    return (read(spark, base_dir, "documents").select("doc_id", "text")
            .join(F.broadcast(clean.unionByName(toxic)), "doc_id"))  # 4,500 rows at most


def document_toxicity(spark: SparkSession, base_dir: str) -> DataFrame:
    """Toxicity of all documents: doc_id, held_out (never learnt from), score, predicted (1 from a score of 0.7)."""
    model = fit_toxicity(labelled_documents(spark, base_dir))
    return toxicity_scores(read(spark, base_dir, "documents").select("doc_id", "text"), model).select(
        "doc_id", held_out("doc_id").alias("held_out"), "score", (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))


def drop_toxic(docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD) -> DataFrame:
    """The documents that score below `threshold`; columns stay as they are."""
    score = free_name(docs, "score")
    return toxicity_scores(docs, model, score).filter(F.col(score) < threshold).drop(score)
