"""Detect benchmark items in documents, including copies with different numbers, names or units.

Both sides are tokenised into words, ignoring case and punctuation. Numbers, names and units are masked with typed
placeholders (slots), and every n-gram window of the resulting template is hashed. These hashes are the join key
between documents and items. Aligned windows define a mapping from the item's slot values to the document's, and
match only if it is nearly one-to-one: "Ann ... Bob ... Ann" matches "Eva ... Tom ... Eva" but not
"Eva ... Tom ... Tom". Verbatim windows always match. A fixed-size Bloom filter drops nearly all windows of clean
text before the shuffle, with no false negatives.

A window that is mostly placeholders is not selective enough, so it is extended until it contains enough literal
words, up to the item's whole template. An item made up entirely of numbers, or entirely of names, has nothing
distinctive left after masking and is only matched verbatim.

Edge cases: null and empty texts, and items of fewer than `MIN_ITEM_WORDS` words, match nothing. Rows are evaluated
independently, even with duplicate or null IDs; items are deduplicated. An empty benchmark flags nothing.
"""

import unicodedata
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    arrays_zip,
    bit_or,
    bool_or,
    col,
    collect_list,
    collect_set,
    exists,
    explode,
    expr,
    flatten,
    ifnull,
    isnotnull,
    least,
    lit,
    sequence,
    shiftright,
    shiftrightunsigned,
    size,
    sort_array,
    struct,
    when,
)

from tillcast.llm.arrays import (
    GOLDEN_RATIO_64,
    factorize,
    make_list_array,
    mix64,
    column_to_numpy,
    sizes_to_offsets,
    sizes_to_group_ids,
    concat_ranges,
)
from tillcast.llm.frames import (
    row_key,
    checkpoint_and_free_shuffles,
    text_or_empty,
    use_small_batches,
)
from tillcast.llm.texts import (
    CodePointBuffer,
    WordSpans,
    boundaries_around,
    iter_chunks,
    in_word,
    column_to_strings,
    unspaced,
    rolling_hashes,
)
from tillcast.operators.joins import broadcast_if_small

MIN_ITEM_WORDS = 5

# English lexicons: number words, units of measure, and common sentence openers that are not names when capitalised.
NUMBER_WORDS = """
zero one two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen sixteen seventeen
eighteen nineteen twenty thirty forty fifty sixty seventy eighty ninety hundred thousand million billion dozen
"""
UNITS = """
mm cm m km millimeter millimeters centimeter centimeters meter meters metre metres kilometer kilometers kilometre
kilometres inch inches foot feet ft yard yards mile miles mph kph acre acres hectare hectares
mg g kg gram grams kilogram kilograms ounce ounces oz pound pounds lb lbs ton tons tonne tonnes
ml l liter liters litre litres cup cups pint pints quart quarts gallon gallons
second seconds minute minutes hour hours day days week weeks month months year years
cent cents dollar dollars euro euros yen rupee rupees rupiah $ € £ ¥ ₹ percent % degree degrees °
volt volts watt watts joule joules calorie calories byte bytes kb mb gb
"""
SENTENCE_OPENERS = """
a after all an and are as at before but by calculate can compute did do does during each every find for from given
he her his how i if in is it its let no of on she so suppose that the their then there these they this to was we what
when where which while who why with you
"""

_LITERAL, _NUMBER, _UNIT, _NAME = range(4)
_WINDOW_SCHEMA = "key binary, position long, words long, template long, values array<long>, is_slot array<boolean>"
_ITEM_WINDOW_SCHEMA = f"{_WINDOW_SCHEMA}, opening long"
_FILTER_BITS = 26
_PROBE_SHIFTS = (64 - _FILTER_BITS, 64 - 2 * _FILTER_BITS)


@dataclass(frozen=True)
class MatchConfig:
    """Thresholds for deciding whether a document contains a benchmark item.

    Windows are `window` words long, capped at the item length, and are extended until they contain half that many
    literal words. Verbatim or consistent windows must cover `min_words` words of the item, or all of a shorter
    item. Consistency is the smaller of the two sides' distinct slot value counts, divided by the number of distinct
    value pairs across all aligned windows, so 1 means a one-to-one mapping.
    """

    window: int = 8
    min_words: int = 13
    min_consistency: float = 0.9


def find_leaks(
    docs: DataFrame, benchmark: DataFrame, config: MatchConfig = MatchConfig()
) -> DataFrame:
    """Return one row per matching pair of document (`doc_id`, `text`) and benchmark item (`item_id`, `text`).

    The output columns are the document's row `key`, `item_id`, `covered` (the fraction of the item's words that
    matched) and `reparameterised` (whether any matched slot has a different value).
    """
    use_small_batches(docs.sparkSession)
    items = benchmark.select(
        col("item_id").alias("doc_id"), text_or_empty().alias("text")
    ).distinct()
    items = items.withColumn("key", row_key("text"))
    item_texts = items.select("key", "text")
    item_windows = checkpoint_and_free_shuffles(
        item_texts.mapInArrow(
            partial(_item_windows, config.window), _ITEM_WINDOW_SCHEMA
        )
    )
    lengths = sorted(
        row[0] for row in item_windows.select(size("values")).distinct().collect()
    )
    doc_texts = docs.select(row_key("text").alias("key"), text_or_empty().alias("text"))
    bloom_filter = _build_bloom_filter(item_windows)
    doc_windows = doc_texts.mapInArrow(
        partial(_document_windows, config.window, lengths, bloom_filter), _WINDOW_SCHEMA
    )

    items_by_template = item_windows.select("template", struct("*").alias("item"))
    candidates = doc_windows.join(broadcast_if_small(items_by_template), "template")
    item = col("item")
    item_values = item["values"].alias("old")
    doc_values = col("values").alias("new")
    value_pairs = arrays_zip(item_values, doc_values, item.is_slot.alias("is_slot"))
    positions = sequence(item.position, item.position + size("values") - 1)
    alignments = candidates.groupBy(
        "key",
        item.key.alias("item_key"),
        item.words.alias("item_words"),
        col("position") - item.position,
    ).agg(
        _collect_array_union(positions).alias("places"),
        _collect_array_union(when(item["values"] == col("values"), positions)).alias(
            "as_written"
        ),
        _collect_array_union(F.filter(value_pairs, lambda pair: pair.is_slot)).alias(
            "slots"
        ),
    )
    distinct_count = least(
        size(array_distinct("slots.old")), size(array_distinct("slots.new"))
    )
    is_consistent = distinct_count >= config.min_consistency * size("slots")
    matches = (
        alignments.filter(is_consistent | (size("as_written") > 0))
        .groupBy("key", "item_key", "item_words")
        .agg(
            size(
                _collect_array_union(
                    when(is_consistent, col("places")).otherwise(col("as_written"))
                )
            ).alias("matched"),
            bool_or(
                is_consistent & exists("slots", lambda pair: pair.old != pair.new)
            ).alias("reparameterised"),
        )
        .filter(col("matched") >= least(lit(config.min_words), "item_words"))
    )
    leaks = matches.join(
        items.select(col("key").alias("item_key"), col("doc_id").alias("item_id")),
        "item_key",
    )
    return leaks.select(
        "key",
        "item_id",
        (col("matched") / col("item_words")).alias("covered"),
        "reparameterised",
    )


def flag_contaminated(
    docs: DataFrame, benchmark: DataFrame, config: MatchConfig = MatchConfig()
) -> DataFrame:
    """Return `doc_id`, a `contaminated` flag and a `leaks` array (see `find_leaks`) for each row of `docs`."""
    leak = struct("item_id", "covered", "reparameterised")
    leaks = (
        find_leaks(docs, benchmark, config)
        .groupBy("key")
        .agg(sort_array(collect_list(leak)).alias("leaks"))
    )
    flagged = docs.select("doc_id", row_key("text").alias("key")).join(
        leaks, "key", "left"
    )
    contaminated = isnotnull("leaks").alias("contaminated")
    return flagged.select(
        "doc_id", contaminated, ifnull("leaks", array()).alias("leaks")
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, config: MatchConfig = MatchConfig()
) -> DataFrame:
    """Return the rows of `docs` that contain no benchmark item, preserving all columns."""
    leaked_keys = broadcast_if_small(
        checkpoint_and_free_shuffles(
            find_leaks(docs, benchmark, config).select("key").distinct()
        )
    )
    return docs.join(leaked_keys, row_key("text") == leaked_keys["key"], "left_anti")


class Templates:
    """A batch of tokenised texts, with each word's case-insensitive hash in `values` and its slot type in `kinds`."""

    def __init__(
        self, texts: Sequence[str], lexicon: Sequence[np.ndarray] = ((), (), ())
    ):
        # The sharp s upper-cases to two letters, so normalise it to "ss" up front.
        chars = CodePointBuffer(
            [unicodedata.normalize("NFKC", text).replace("ß", "ss") for text in texts]
        )
        is_digit = chars.mapped(str.isdigit)
        is_standalone = chars.mapped(_is_standalone_token)
        is_digit |= (
            chars.mapped(".,".__contains__)
            & np.roll(is_digit, 1)
            & np.roll(is_digit, -1)
        )
        words = WordSpans(
            chars,
            inside=chars.mapped(in_word) | is_digit | is_standalone,
            cuts=boundaries_around(is_standalone) | (is_digit != np.roll(is_digit, 1)),
            spelling=chars.mapped(
                lambda character: ord(character.casefold()[0]), np.int32
            ),
        )
        self.values = words.hashes()
        self.offsets = words.offsets
        unique_indices, codes = factorize(self.values)
        is_number, is_unit, is_opener = (
            np.isin(self.values[unique_indices], vocab)[codes] for vocab in lexicon
        )
        is_name = chars.mapped(str.isupper)[words.starts] & ~is_opener
        self.kinds = np.select(
            [is_digit[words.starts] | is_number, is_unit, is_name],
            [_NUMBER, _UNIT, _NAME],
            _LITERAL,
        )
        self.text_of = sizes_to_group_ids(np.diff(self.offsets))

    def forms(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the word hashes in three forms: verbatim, with numbers and units masked, and with names masked too.

        Names are detected only by capitalisation, so the first two forms let a copy with different casing match.
        Each form comes with a prefix sum of the words that changed; a window with none duplicates the previous form.
        """
        previous = self.values
        yield previous, np.arange(len(previous) + 1)
        placeholders = mix64(np.arange(_NAME + 1, dtype=np.uint64))[self.kinds]
        for max_kind in (_UNIT, _NAME):
            form = np.where(
                (self.kinds != _LITERAL) & (self.kinds <= max_kind),
                placeholders,
                self.values,
            )
            yield form, sizes_to_offsets(form != previous)
            previous = form

    def telling_windows(self, form: np.ndarray, window: int) -> np.ndarray:
        """Return the start and end offsets of the windows used to match benchmark items in the given form.

        A window with too few literal words is extended forwards and, separately, backwards, because an excerpt may
        be truncated on either side of it. An item with too few literal words overall becomes a single window.
        """
        starts = np.arange(len(form))
        is_literal = form == self.values
        text_starts = self.offsets[self.text_of]
        text_ends = self.offsets[self.text_of + 1]
        sizes = np.minimum(text_ends - text_starts, window)
        literal_cumsum = sizes_to_offsets(is_literal)
        distinctive_cumsum = sizes_to_offsets(is_literal | (form != form[text_starts]))
        valid = (
            (sizes >= min(MIN_ITEM_WORDS, window))
            & (starts + sizes <= text_ends)
            & (distinctive_cumsum[text_ends] > distinctive_cumsum[text_starts])
        )
        starts = starts[valid]
        sizes = sizes[valid]
        text_starts = text_starts[valid]
        text_ends = text_ends[valid]
        ends = starts + sizes
        min_literals = (sizes + 1) // 2
        extended_ends = np.maximum(
            ends, np.searchsorted(literal_cumsum, literal_cumsum[starts] + min_literals)
        )
        extended_starts = np.minimum(
            starts,
            np.searchsorted(
                literal_cumsum, literal_cumsum[ends] - min_literals, "right"
            )
            - 1,
        )
        forward_spans = np.stack([starts, extended_ends])[:, extended_ends <= text_ends]
        backward_spans = np.stack([extended_starts, ends])[
            :, extended_starts >= text_starts
        ]
        full_spans = np.stack([text_starts, text_ends])[
            :, literal_cumsum[text_ends] - literal_cumsum[text_starts] < min_literals
        ]
        return np.unique(np.hstack([forward_spans, backward_spans, full_spans]), axis=1)

    def rows(
        self, keys: pa.Array, starts: np.ndarray, sizes: np.ndarray, hashes: np.ndarray
    ) -> pa.RecordBatch:
        text_indices = self.text_of[starts]
        word_indices = concat_ranges(starts, sizes)
        return pa.record_batch(
            {
                "key": keys.take(text_indices),
                "position": starts - self.offsets[text_indices],
                "words": np.diff(self.offsets)[text_indices],
                "template": hashes.view(np.int64),
                "values": make_list_array(
                    self.values[word_indices].view(np.int64), sizes
                ),
                "is_slot": make_list_array(self.kinds[word_indices] != _LITERAL, sizes),
            }
        )


def _is_standalone_token(character: str) -> bool:
    return (
        character in "%°"
        or unicodedata.category(character) == "Sc"
        or unspaced(character)
    )


def _iter_templates(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[pa.Array, Templates]]:
    lexicon = [
        Templates([words]).values for words in (NUMBER_WORDS, UNITS, SENTENCE_OPENERS)
    ]
    for chunk in iter_chunks(batches, "text"):
        yield chunk["key"], Templates(column_to_strings(chunk["text"]), lexicon)


def _hash_selected_windows(
    form: np.ndarray, starts: np.ndarray, sizes: np.ndarray
) -> np.ndarray:
    """Compute the same hashes as `rolling_hashes` for selected variable-length windows."""
    hashes = np.full(len(starts), GOLDEN_RATIO_64)
    active = np.arange(len(starts))
    for offset in range(sizes.max(initial=0)):
        active = active[sizes[active] > offset]
        hashes[active] = (
            hashes[active] + form[starts[active] + offset]
        ) * GOLDEN_RATIO_64
    return hashes


def _item_windows(
    window: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield item windows. For extended windows, `opening` is the bitwise-inverted hash of the first `window` words."""
    for keys, templates in _iter_templates(batches):
        for form, changed_cumsum in templates.forms():
            starts, ends = templates.telling_windows(form, window)
            is_new = changed_cumsum[ends] > changed_cumsum[starts]
            starts, sizes = starts[is_new], (ends - starts)[is_new]
            if len(starts):
                batch = templates.rows(
                    keys, starts, sizes, _hash_selected_windows(form, starts, sizes)
                )
                prefix_hashes = ~_hash_selected_windows(
                    form, starts, np.minimum(sizes, window)
                )
                yield batch.append_column(
                    "opening",
                    pa.array(prefix_hashes.view(np.int64), mask=sizes <= window),
                )


def _document_windows(
    window: int,
    lengths: Sequence[int],
    bloom_filter: np.ndarray,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for keys, templates in _iter_templates(batches):
        for form, changed_cumsum in templates.forms():
            for starts, length, hashes in _candidates(
                form, window, lengths, bloom_filter
            ):
                within_text = (
                    templates.text_of[starts] == templates.text_of[starts + length - 1]
                )
                valid = np.flatnonzero(
                    within_text
                    & (changed_cumsum[starts + length] > changed_cumsum[starts])
                )
                if len(valid):
                    yield templates.rows(
                        keys, starts[valid], np.full(len(valid), length), hashes[valid]
                    )


def _candidates(
    form: np.ndarray, window: int, lengths: Sequence[int], bloom_filter: np.ndarray
) -> Iterator[tuple[np.ndarray, int, np.ndarray]]:
    """Yield (starts, length, hashes) for windows that pass the Bloom filter. Only prefix matches are extended."""
    for length in sorted({min(length, window) for length in lengths}):
        hashes = rolling_hashes(form, length)
        starts = _probe_bloom_filter(bloom_filter, hashes)
        yield starts, length, hashes[starts]
    extended_lengths = {length for length in lengths if length > window}
    if not extended_lengths:
        return
    starts = _probe_bloom_filter(bloom_filter, ~hashes)
    hashes = hashes[starts]
    for length in range(window + 1, max(extended_lengths) + 1):
        starts = starts[starts + length <= len(form)]
        if not len(starts):
            return
        hashes = (hashes[: len(starts)] + form[starts + length - 1]) * GOLDEN_RATIO_64
        if length in extended_lengths:
            hits = _probe_bloom_filter(bloom_filter, hashes)
            yield starts[hits], length, hashes[hits]


def _probe_bloom_filter(bloom_filter: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Return the indices, in ascending order, of the hashes that the Bloom filter might contain."""
    indices = np.arange(len(hashes))
    for shift in _PROBE_SHIFTS:
        bits = (hashes >> np.uint64(shift)).view(np.int64) & ((1 << _FILTER_BITS) - 1)
        hits = np.flatnonzero(bloom_filter[bits >> 6] >> (bits & 63) & 1)
        indices, hashes = indices[hits], hashes[hits]
    return indices


def _build_bloom_filter(windows: DataFrame) -> np.ndarray:
    """Build a fixed-size 8 MB Bloom filter. Above roughly ten million windows, more false positives reach the join."""
    hashes = windows.select(
        explode(array("template", "opening")).alias("hash")
    ).dropna()
    probes = [
        shiftrightunsigned("hash", shift) % (1 << _FILTER_BITS)
        for shift in _PROBE_SHIFTS
    ]
    bits = hashes.select(explode(array(*probes)).alias("bit"))
    mask = bit_or(expr("shiftleft(1L, int(bit % 64))"))
    bitmasks = (
        bits.groupBy(shiftright("bit", 6).alias("word"))
        .agg(mask.alias("mask"))
        .toArrow()
    )
    bloom_filter = np.zeros(1 << (_FILTER_BITS - 6), np.int64)
    bloom_filter[column_to_numpy(bitmasks, "word")] = column_to_numpy(bitmasks, "mask")
    return bloom_filter


def _collect_array_union(arrays: Column) -> Column:
    return array_distinct(flatten(collect_set(arrays)))
