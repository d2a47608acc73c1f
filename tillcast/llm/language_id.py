"""Identify languages with one interpolated Kneser-Ney character model per language.

Text is normalized to lowercase letters with single spaces between words. It is assigned the language whose model
gives the lowest cross-entropy per character, and is rejected if even that is implausibly high for the language.
Spark counts the n-grams of all training texts without pruning. Tasks write them to the shared folder as sorted hash
arrays, in as many shards as each language needs, and scoring memory-maps those files instead of loading them.
Confidence and rejection are calibrated on held-out documents. A language too rare for a holdout set uses the
baseline cross-entropy of the other languages or, if none has a holdout set, its own unigram entropy.

Edge cases: text that is null or has no letters is labelled `und` with score 0 and rejected. If no model could be
trained, all other text is `und` but not rejected. Rows with a null language are excluded from training. Ties go to
the first language in code point order. Every row is scored independently and in full, regardless of length,
duplicates or missing ids.
"""

import uuid
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    ceil,
    col,
    count_if,
    explode,
    least,
    left,
    lit,
    log2,
    right,
    shiftrightunsigned,
    substring,
    when,
)

from tillcast.llm.arrays import (
    GOLDEN_RATIO_64,
    factorize,
    find,
    column_to_numpy,
    sizes_to_offsets,
    sizes_to_group_ids,
    stable_argsort,
)
from tillcast.llm.folders import Folder
from tillcast.llm.frames import (
    checkpoint_and_free_shuffles,
    text_or_empty,
    uniform,
    use_small_batches,
)
from tillcast.llm.texts import (
    CodePointBuffer,
    to_code_points,
    iter_chunks,
    in_word,
    column_to_strings,
    rolling_hashes,
)
from tillcast.operators.evaluation import new_work_dir
from tillcast.operators.joins import broadcast_if_small

UNDETERMINED = "und"
_PREDICTION_SCHEMA = (
    "lang string, score double, cross_entropy double, characters long, rejected boolean"
)
_SHARD_SCHEMA = (
    "lang string, shard long, shards long, file string, ngrams long, contexts long"
)
_SPACE = ord(" ")
# Size of the uniform base distribution that assigns the remaining probability mass to unseen characters.
_ALPHABET_SIZE = 1 << 16
# Chunks are large because each distinct n-gram of a chunk is looked up only once.
_CHUNK_BYTES = 1 << 20
_COUNTS_PER_TASK = 1 << 19
# Text within this many bits per character of its language's baseline cross-entropy is never rejected.
_MIN_MARGIN = 1.0
# Below roughly this many characters, sampling noise dominates the variance of a text's cross-entropy.
_SHORT_TEXT_LENGTH = 100


@dataclass(frozen=True)
class HashTable:
    """A lookup table keyed by sorted hashes. The last value is the default for missing keys."""

    keys: np.ndarray
    values: np.ndarray

    def __getitem__(self, keys: np.ndarray) -> np.ndarray:
        return self.values[find(self.keys, keys)]


class Shard:
    """A model file holding all n-grams for a subset of contexts.

    Layout: sorted n-gram hashes, sorted context hashes, discounted probabilities, backoff weights.
    """

    def __init__(self, folder: str, file: str, ngrams: int, contexts: int):
        self.folder = folder
        self.file = file
        self.ngrams = ngrams
        self.contexts = contexts
        self._content = None

    def __getstate__(self) -> dict:
        return {**vars(self), "_content": None}

    def tables(self) -> tuple[HashTable, HashTable]:
        """Return lookup tables for discounted probabilities by n-gram and backoff weights by context."""
        if self._content is None:
            self._content = Folder(self.folder).mapped(self.file)
        hashes = np.frombuffer(self._content, "<u8", self.ngrams + self.contexts)
        keys, contexts = np.split(hashes, [self.ngrams])
        probs, backoffs = np.split(
            np.frombuffer(self._content, "<f4", offset=hashes.nbytes), [self.ngrams + 1]
        )
        return HashTable(keys, probs), HashTable(contexts, backoffs)


@dataclass(frozen=True)
class CharacterModel:
    """P(character | context) = probs[context + character] + backoffs[context] * P(character | shorter context).

    Contexts are hash-partitioned across `shard_count` shards. `shards` holds only the non-empty ones.
    """

    shard_count: int
    shards: dict[int, Shard]
    usual_entropy: float

    def look_up(
        self, keys: np.ndarray, contexts: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each n-gram's discounted probability and its context's backoff weight, given the hashes of both."""
        probs = np.zeros(len(keys))
        backoffs = np.ones(len(keys))
        shard_ids = (contexts >> np.uint64(32)).view(np.int64) % self.shard_count
        by_shard = stable_argsort(shard_ids)
        offsets = sizes_to_offsets(np.bincount(shard_ids, minlength=self.shard_count))
        for shard_id, shard in self.shards.items():
            indices = by_shard[offsets[shard_id] : offsets[shard_id + 1]]
            if len(indices):
                prob_table, backoff_table = shard.tables()
                probs[indices], backoffs[indices] = (
                    prob_table[keys[indices]],
                    backoff_table[contexts[indices]],
                )
        return probs, backoffs


@dataclass(frozen=True)
class LanguageModels:
    """Per-language models, with a softmax inverse temperature (`sharpness`) and an excess entropy threshold (`margin`)."""

    order: int
    models: dict[str, CharacterModel]
    sharpness: float = 1.0
    margin: float = _MIN_MARGIN

    def probabilities(self, ngrams: np.ndarray) -> np.ndarray:
        """Return P(last character | preceding characters) for each language and each row of code points."""
        return np.array([*self._probabilities(ngrams)]).reshape(
            len(self.models), len(ngrams)
        )

    def _probabilities(self, ngrams: np.ndarray) -> Iterator[np.ndarray]:
        """Yield probabilities one language at a time, so a long tail of labels does not multiply memory use per chunk."""
        hashes_by_order = []
        for start in reversed(range(self.order)):
            keys, key_ids = np.unique(
                _hash_ngrams(ngrams[:, start:]), return_inverse=True
            )
            contexts = np.empty_like(keys)
            contexts[key_ids] = _hash_ngrams(ngrams[:, start:-1])
            hashes_by_order.append((keys, contexts, key_ids))
        for model in self.models.values():
            interpolated = np.full(len(ngrams), 1 / _ALPHABET_SIZE)
            for keys, contexts, key_ids in hashes_by_order:
                probs, backoffs = model.look_up(keys, contexts)
                interpolated *= backoffs[key_ids]
                interpolated += probs[key_ids]
            yield interpolated

    def cross_entropies(self, texts: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
        """Return bits per character for each text and language, and the number of characters scored in each text."""
        symbols, lengths = _encode_texts(texts, self.order)
        positions, ngram_ids = factorize(rolling_hashes(symbols, self.order))
        ngrams = symbols[positions[:, None] + np.arange(self.order)]
        is_padding = _is_padding(ngrams)
        bits = (
            np.where(is_padding, 0, -np.log2(row))
            for row in self._probabilities(ngrams)
        )
        starts = sizes_to_offsets(lengths + self.order - 1)[:-1]
        totals = np.array([np.add.reduceat(row[ngram_ids], starts) for row in bits])
        return (
            totals.reshape(len(self.models), len(texts)) / np.maximum(lengths, 1)
        ).T, lengths

    def identify(self, texts: Sequence[str]) -> pa.StructArray:
        entropies, lengths = self.cross_entropies(texts)
        if not self.models:
            entropies = np.zeros((len(texts), 1))
        is_unknown = (lengths == 0) | (not self.models)
        predicted = np.where(is_unknown, -1, entropies.argmin(axis=1))
        min_entropies = entropies.min(axis=1)
        baselines = np.array(
            [*(model.usual_entropy for model in self.models.values()), np.inf]
        )
        columns = {
            "lang": np.array([*self.models, UNDETERMINED], object)[predicted],
            "score": np.where(
                is_unknown,
                0.0,
                _posteriors(entropies, lengths, self.sharpness).max(axis=1),
            ),
            "cross_entropy": pa.array(min_entropies, mask=is_unknown),
            "characters": lengths,
            "rejected": (lengths == 0)
            | (
                _excess_entropy(min_entropies, baselines[predicted], lengths)
                > self.margin
            ),
        }
        return pa.record_batch(columns).to_struct_array()


def train_language_models(
    docs: DataFrame,
    order: int = 5,
    *,
    calibration_documents: int = 2000,
    false_rejection_rate: float = 0.001,
    shard_ngrams: int = 1 << 18,
) -> LanguageModels:
    """Train one model per language in `docs` (`doc_id`, `text`, `lang`).

    All n-grams are written to a new directory in the shared folder, about `shard_ngrams` per file, and the models are
    usable only while those files exist. For languages with at least 20 documents, 10% (capped at about
    `calibration_documents`, sampled by `doc_id`) are held out from the counts for calibration.
    The rejection margin is set so that at most a `false_rejection_rate` fraction of these would be rejected.
    """
    use_small_batches(docs.sparkSession)
    labelled = docs.select(
        "doc_id", text_or_empty().alias("text"), col("lang").cast("string")
    ).dropna(subset="lang")
    doc_counts = checkpoint_and_free_shuffles(
        labelled.where(col("text").rlike(r"\p{L}")).groupBy("lang").count()
    )
    holdout_fraction = when(
        col("count") >= 20, least(lit(0.1), calibration_documents / col("count"))
    ).otherwise(0)
    split = labelled.join(broadcast_if_small(doc_counts), "lang").withColumn(
        "calibrates", uniform("doc_id") < holdout_fraction
    )
    train_docs, holdout_docs = (
        split.where(col("calibrates") == flag).select("lang", "text")
        for flag in (False, True)
    )
    counts = checkpoint_and_free_shuffles(_kneser_ney_counts(train_docs, order))
    models = _write_models(
        _discount_counts(counts, shard_ngrams), _unigram_entropies(counts, order)
    )
    return _calibrate_models(
        LanguageModels(order, models),
        holdout_docs.where(col("lang").isin([*models])),
        false_rejection_rate,
    )


def detect_language(text: Column, languages: LanguageModels) -> Column:
    """Return a struct of `lang`, its probability `score`, `cross_entropy` in bits, `characters` scored, and `rejected`."""

    @arrow_udf(_PREDICTION_SCHEMA)
    def detect_language_udf(texts: pa.Array) -> pa.Array:
        chunks = iter_chunks([pa.record_batch({"text": texts})], "text", _CHUNK_BYTES)
        return pa.concat_arrays(
            [languages.identify(column_to_strings(chunk["text"])) for chunk in chunks]
        )

    return detect_language_udf(text.cast("string"))


def drop_rejected(docs: DataFrame, languages: LanguageModels) -> DataFrame:
    """Filter out the rows of `docs` whose `text` is rejected, keeping all columns."""
    return docs.where(~detect_language(col("text"), languages)["rejected"])


def _encode_texts(texts: Sequence[str], order: int) -> tuple[np.ndarray, np.ndarray]:
    """Encode texts as lowercase letters and single spaces, with `order - 1` spaces of padding between and around them."""
    characters = CodePointBuffer([text.lower() for text in texts])
    has_letter = np.logical_or.reduceat(
        characters.mapped(str.isalpha), characters.offsets[:-1]
    )
    is_letter = characters.mapped(
        lambda character: character.isalpha()
        or in_word(character)
        and not character.isalnum()
    )
    is_letter &= np.repeat(has_letter, np.diff(characters.offsets))
    keep_mask = is_letter | np.roll(is_letter, 1)
    lengths = np.add.reduceat(keep_mask, characters.offsets[:-1], dtype=np.int64)
    symbols = np.where(is_letter, characters.points, _SPACE)[keep_mask]
    return (
        np.insert(
            symbols, np.repeat(sizes_to_offsets(lengths), order - 1), _SPACE
        ).view(np.uint64),
        lengths,
    )


def _is_padding(ngrams: np.ndarray) -> np.ndarray:
    return (ngrams[:, -2:] == _SPACE).all(axis=1)


def _hash_ngrams(ngrams: np.ndarray) -> np.ndarray:
    hashes = np.full(len(ngrams), GOLDEN_RATIO_64)
    for symbols in ngrams.T:
        hashes = (hashes + symbols) * GOLDEN_RATIO_64
    return hashes


def _count_ngrams(
    order: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Count highest-order n-grams by language, pre-aggregating within the task and flushing when the buffer grows large."""
    counts = []

    def merge_counts() -> pa.Table:
        totals = (
            pa.concat_tables(counts)
            .group_by(["lang", "gram"], use_threads=False)
            .aggregate([("count", "sum")])
        )
        return totals.rename_columns({"count_sum": "count"})

    for chunk in iter_chunks(batches, "text", _CHUNK_BYTES):
        symbols, lengths = _encode_texts(column_to_strings(chunk["text"]), order)
        text_ids = sizes_to_group_ids(lengths + order - 1)
        lang_ids = (
            chunk["lang"].dictionary_encode().indices.to_numpy().astype(np.uint64)
        )
        positions, ngram_ids = factorize(
            rolling_hashes(symbols, order) + lang_ids[text_ids]
        )
        ngrams = symbols[positions[:, None] + np.arange(order)]
        ngram_strings = ngrams.astype("<u4").view(f"<U{order}").ravel()
        chunk_counts = pa.table(
            {
                "lang": chunk["lang"].take(text_ids[positions]),
                "gram": ngram_strings,
                "count": np.bincount(ngram_ids),
            }
        )
        counts.append(chunk_counts.filter(~_is_padding(ngrams)))
        if sum(map(len, counts)) > _COUNTS_PER_TASK:
            counts = [merge_counts()]
            if len(counts[0]) > _COUNTS_PER_TASK // 2:
                yield from counts.pop().to_batches()
    if counts:
        yield from merge_counts().to_batches()


def _kneser_ney_counts(docs: DataFrame, order: int) -> DataFrame:
    """Return each n-gram with its `count` and the `total` count of its context.

    Highest-order n-grams use raw counts. Lower orders use continuation counts (distinct preceding characters).
    """
    partial_counts = docs.mapInArrow(
        partial(_count_ngrams, order), "lang string, gram string, count long"
    )
    raw_counts = checkpoint_and_free_shuffles(
        partial_counts.groupBy("lang", "gram").agg(F.sum("count").alias("count"))
    )
    suffixes = array(*[right("gram", lit(length)) for length in range(2, order + 1)])
    distinct_ngrams = raw_counts.select(
        "lang", explode(suffixes).alias("gram")
    ).distinct()
    continuation_counts = distinct_ngrams.groupBy(
        "lang", substring("gram", 2, order).alias("gram")
    ).count()
    context_window = Window.partitionBy("lang", left("gram", F.length("gram") - 1))
    return raw_counts.unionByName(continuation_counts).withColumn(
        "total", F.sum("count").over(context_window)
    )


def _unigram_entropies(counts: DataFrame, order: int) -> dict[str, float]:
    """Return the entropy of each language's character frequencies, in bits per character."""
    by_char = counts.where(F.length("gram") == order).groupBy(
        "lang", right("gram", lit(1))
    )
    char_counts = by_char.agg(F.sum("count").alias("count"))
    count = col("count")
    entropy = log2(F.sum(count)) - F.sum(count * log2(count)) / F.sum(count)
    return dict(char_counts.groupBy("lang").agg(entropy).collect())


def _discount_counts(counts: DataFrame, shard_ngrams: int) -> DataFrame:
    """Return each n-gram with its discounted probability (`share`) and the shard count for its language (`shards`)."""
    counts = counts.withColumn("length", F.length("gram"))
    n1, n2 = (count_if(col("count") == count) + 1 for count in (1, 2))
    discount = n1 / (n1 + 2 * n2)
    discounts = counts.groupBy("lang", "length").agg(
        discount.alias("discount"), F.count("*").alias("grams")
    )
    num_shards = ceil(F.sum("grams").over(Window.partitionBy("lang")) / shard_ngrams)
    joined = counts.join(
        broadcast_if_small(
            checkpoint_and_free_shuffles(discounts.withColumn("shards", num_shards))
        ),
        ["lang", "length"],
    )
    discounted_prob = (col("count") - col("discount")) / col("total")
    return joined.select(
        "lang", "shards", "length", "gram", discounted_prob.alias("share")
    )


def _hash_ngram_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Replace each n-gram with its hash and the hash of its context."""
    for batch in batches:
        for length in np.unique(column_to_numpy(batch, "length")):
            rows = batch.filter(column_to_numpy(batch, "length") == length)
            ngrams = (
                to_code_points("".join(column_to_strings(rows["gram"])))
                .reshape(-1, length)
                .astype(np.uint64)
            )
            key, context = (
                _hash_ngrams(symbols).view(np.int64)
                for symbols in (ngrams, ngrams[:, :-1])
            )
            passthrough = {name: rows[name] for name in ("lang", "shards", "share")}
            yield pa.record_batch({**passthrough, "key": key, "context": context})


def _write_models(
    ngrams: DataFrame, baseline_entropies: dict[str, float]
) -> dict[str, CharacterModel]:
    """Write the shards of all languages on the executors. Only file metadata is collected to the driver."""
    folder = new_work_dir(ngrams.sparkSession)
    entries = ngrams.mapInArrow(
        _hash_ngram_batches,
        "lang string, shards long, share double, key long, context long",
    )
    sharded = entries.withColumn(
        "shard", shiftrightunsigned("context", 32) % col("shards")
    )
    manifest = sharded.groupBy("lang", "shard").applyInArrow(
        lambda table: _write_shard(folder, table), _SHARD_SCHEMA
    )
    models = {}
    for row in sorted(manifest.collect()):
        model = models.setdefault(
            row.lang, CharacterModel(row.shards, {}, baseline_entropies[row.lang])
        )
        model.shards[row.shard] = Shard(folder, row.file, row.ngrams, row.contexts)
    return models


def _write_shard(folder: str, entries: pa.Table) -> pa.Table:
    """Write one shard file and return its metadata.

    A context's backoff weight is the probability mass removed by discounting, so probabilities sum to one.
    """
    keys, contexts = (
        column_to_numpy(entries, name).view(np.uint64) for name in ("key", "context")
    )
    by_key = np.argsort(keys)
    probs, (contexts, context_ids) = column_to_numpy(entries, "share")[
        by_key
    ], np.unique(contexts[by_key], return_inverse=True)
    backoffs = 1 - np.bincount(context_ids, probs)
    hashes = np.concatenate([keys[by_key], contexts])
    values = np.concatenate([probs, [0.0], backoffs, [1.0]])
    # Use a unique file name per task attempt so that a late attempt cannot corrupt a file already in use.
    file = f"{uuid.uuid4().hex}.bin"
    Folder(folder).write(
        file, hashes.astype("<u8").tobytes() + values.astype("<f4").tobytes()
    )
    shard_columns = {name: entries[name][:1] for name in ("lang", "shard", "shards")}
    return pa.table(
        {
            **shard_columns,
            "file": [file],
            "ngrams": [len(keys)],
            "contexts": [len(contexts)],
        }
    )


def _posteriors(
    entropies: np.ndarray, lengths: np.ndarray, sharpness: float
) -> np.ndarray:
    """Return language posteriors. Evidence is scaled by sqrt(length) because characters are far from independent."""
    odds = np.exp2(
        (entropies.min(axis=1, keepdims=True) - entropies)
        * sharpness
        * np.sqrt(lengths)[:, None]
    )
    return odds / odds.sum(axis=1, keepdims=True)


def _excess_entropy(
    entropies: np.ndarray, baselines: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    return (entropies - baselines) / np.sqrt(
        1 + _SHORT_TEXT_LENGTH / np.maximum(lengths, 1)
    )


def _measure(
    languages: LanguageModels, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    lang_codes = list(languages.models)
    for chunk in iter_chunks(batches, "text", _CHUNK_BYTES):
        entropies, lengths = languages.cross_entropies(column_to_strings(chunk["text"]))
        labels = [lang_codes.index(lang) for lang in chunk["lang"].to_pylist()]
        yield pa.record_batch(
            {"truth": labels, "length": lengths, "entropies": list(entropies)}
        ).filter(lengths > 0)


def _calibrate_models(
    languages: LanguageModels, docs: DataFrame, false_rejection_rate: float
) -> LanguageModels:
    """Fit sharpness by log loss, and fit the baseline entropies and rejection margin on correctly classified documents.

    A language with no such documents falls back to the median over those of all languages. If there are none at all,
    the baseline entropies are left unchanged.
    """
    schema = "truth long, length long, entropies array<double>"
    scored = docs.mapInArrow(partial(_measure, languages), schema).toArrow()
    if not len(scored):
        return languages
    labels = column_to_numpy(scored, "truth")
    lengths = column_to_numpy(scored, "length")
    entropies = np.stack(column_to_numpy(scored, "entropies"))

    def log_loss(sharpness: float) -> float:
        label_probs = _posteriors(entropies, lengths, sharpness)[
            np.arange(len(labels)), labels
        ]
        return round(-np.log(np.clip(label_probs, 1e-3, 1 - 1e-3)).mean(), 6)

    predicted = entropies.argmin(axis=1)
    min_entropies = entropies.min(axis=1)
    is_correct = predicted == labels
    medians = pd.Series(min_entropies[is_correct]).groupby(labels[is_correct]).median()
    baselines = np.array([model.usual_entropy for model in languages.models.values()])
    if is_correct.any():
        baselines = medians.reindex(
            range(len(baselines)), fill_value=np.median(min_entropies[is_correct])
        ).to_numpy()
    excess = np.append(
        _excess_entropy(min_entropies, baselines[predicted], lengths)[is_correct], 0
    )
    return LanguageModels(
        languages.order,
        {
            lang: replace(model, usual_entropy=baseline)
            for (lang, model), baseline in zip(languages.models.items(), baselines)
        },
        sharpness=min(2 ** np.arange(-4, 4.5, 0.5), key=log_loss),
        margin=max(
            _MIN_MARGIN, np.quantile(excess, 1 - false_rejection_rate, method="higher")
        ),
    )
