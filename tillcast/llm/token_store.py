"""Store token ids as one zstandard frame per document, compressed with a shared dictionary.

Short documents compress poorly on their own. The dictionary, trained on serialised id arrays, supplies the missing
context, and any document can still be fetched with one range read. A store has this layout:

    dictionary.zdict   the shared dictionary; empty if there was not enough training data
    frames/*.bin       `MAGIC`, the dictionary's SHA-256, then frames of little-endian ids in ascending `doc_id`
    index/             Parquet: `doc_id`, `start` (global token offset), `n_tokens`, `file`, `offset`, `length`
    manifest.json      the id type and the dictionary and tokenizer hashes; written last

Each task attempt writes its own file and the index references only successful attempts, so a lost executor leaves
at most an orphaned file. The folder may be on any file system that pyarrow supports.

Edge cases: null or empty text is stored as just the end id. Rows with a duplicate `doc_id` are all stored, ordered
by text hash; null ids sort first. Empty input produces an empty store.
"""

import hashlib
import json
import os
import uuid
from collections.abc import Iterator, Sequence
from contextlib import ExitStack
from functools import partial
from itertools import chain, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark import Broadcast, TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, substring, xxhash64
from tokenizers import Tokenizer

from tillcast.llm.arrays import (
    run_start_mask,
    make_list_array,
    column_to_numpy,
    sizes_to_offsets,
)
from tillcast.llm.folders import Folder
from tillcast.llm.frames import (
    bounded_sample,
    checkpoint_and_free_shuffles,
    get_shuffle_partitions,
    text_or_empty,
    use_small_batches,
)
from tillcast.llm.texts import iter_chunks, column_to_strings
from tillcast.operators.ranking import with_exclusive_prefix_sum

MAGIC = b"TILLTOK1"
_INDEX_ENTRY_SCHEMA = (
    "doc_id long, n_tokens long, file string, offset long, length long"
)
_SAMPLE_CHARACTERS = 4096
_READ_BYTES = 1 << 21
_ENCODED_BYTES = 4 << 20
_REMEMBERED_BYTES = 48 << 20
_WORDS_AT_ONCE, _SEPARATOR = 256, " \x01 "
_WHITESPACE_PROBE = " It's  two\twords,\n\nnot 1 2 - . e \N{COMBINING ACUTE ACCENT}x ΟΔΟΣ Σ\r\n'll\x0b\x0c end "


class TextEncoder:
    """Encodes texts as serialised token ids terminated by `end_id`.

    Most words in a corpus are repeats. With `by_word`, each distinct word is encoded once and cached, which
    produces the same ids as long as the tokenizer splits on whitespace and discards it.
    """

    def __init__(self, tokenizer_json: str, end_id: int, by_word: bool):
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self.id_type = (
            "<u2"
            if max(end_id, *self._tokenizer.get_vocab().values()) < 1 << 16
            else "<u4"
        )
        self._end = np.array([end_id], self.id_type).tobytes()
        self._by_word = by_word
        self._known = pa.schema({"word": pa.string(), "ids": pa.binary()}).empty_table()
        self._separator_ids = self._ids([_SEPARATOR])[0]
        if by_word and self._word_by_word(
            pa.array([_WHITESPACE_PROBE])
        ) != self._serialised(pa.array([_WHITESPACE_PROBE])):
            raise ValueError(
                "This tokenizer encodes white space, so it cannot be applied word by word."
            )

    def encode(self, texts: pa.Array) -> list[bytes]:
        payloads = (
            self._word_by_word(texts.cast(pa.string()))
            if self._by_word
            else self._serialised(texts)
        )
        return [payload + self._end for payload in payloads.to_pylist()]

    def _ids(self, texts: Sequence[str]) -> list[np.ndarray]:
        encodings = self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [np.array(encoding.ids, self.id_type) for encoding in encodings]

    def _serialised(self, texts: pa.Array) -> pa.Array:
        return pa.array(
            [self._ids([text])[0].tobytes() for text in column_to_strings(texts)],
            pa.binary(),
        )

    def _serialised_words(self, words: pa.Array) -> pa.Array:
        """Encode words in separator-joined batches, falling back to one at a time if the separator is ambiguous."""
        parts = [pa.array([], pa.binary())]
        for start in range(0, len(words), _WORDS_AT_ONCE):
            batch = words[start : start + _WORDS_AT_ONCE]
            joined = pc.binary_join(
                pa.ListArray.from_arrays([0, len(batch)], batch), _SEPARATOR
            )
            ids = self._ids([column_to_strings(joined)[0] + _SEPARATOR])[0]
            is_separator = np.isin(ids, self._separator_ids)
            if len(self._separator_ids) != 1 or is_separator.sum() != len(batch):
                parts.append(self._serialised(batch))
                continue
            offsets = (
                np.append(
                    0, np.flatnonzero(is_separator) - np.arange(len(batch))
                ).astype(np.int32)
                * ids.itemsize
            )
            buffers = [None, pa.py_buffer(offsets), pa.py_buffer(ids[~is_separator])]
            parts.append(pa.Array.from_buffers(pa.binary(), len(batch), buffers))
        return pa.concat_arrays(parts)

    def _word_by_word(self, texts: pa.Array) -> pa.Array:
        word_lists = pc.ascii_split_whitespace(texts)
        dict_encoded = word_lists.flatten().dictionary_encode()
        dict_indices = pc.index_in(self._known["word"], dict_encoded.dictionary)
        cache_hits = dict_indices.drop_null().to_numpy()
        cache_misses = np.setdiff1d(
            np.arange(len(dict_encoded.dictionary)), cache_hits, assume_unique=True
        )
        new_words = dict_encoded.dictionary.take(cache_misses)
        new_entries = pa.table(
            {"word": new_words, "ids": self._serialised_words(new_words)}
        )
        ids = pa.concat_arrays(
            [
                *self._known["ids"].filter(dict_indices.is_valid()).chunks,
                *new_entries["ids"].chunks,
            ]
        )
        self._known = pa.concat_tables([self._known, new_entries])
        # Frequent words tend to be cached first, so evict the newer half.
        while self._known.nbytes > _REMEMBERED_BYTES:
            self._known = self._known[: len(self._known) // 2]
        ordered_ids = ids.take(np.argsort(np.append(cache_hits, cache_misses))).take(
            dict_encoded.indices
        )
        return pc.binary_join(
            pa.ListArray.from_arrays(word_lists.offsets, ordered_ids), b""
        )


def write_tokens(
    docs: DataFrame,
    path: str,
    tokenizer_file: str,
    end_id: int,
    by_word: bool = False,
    dictionary_bytes: int = 1 << 17,
    dictionary_documents: int = 2000,
    level: int = 3,
) -> None:
    """Tokenize the full `text` of each row in `docs` and write a store ordered by `doc_id`.

    `path` must not already contain a store. The dictionary is trained on prefixes of at most `dictionary_documents`
    documents and affects only the store's size, not its content. See `TextEncoder` for `by_word`.
    """
    use_small_batches(docs.sparkSession)
    folder = Folder(path)
    if folder.holds("manifest.json"):
        raise FileExistsError(f"{path} already holds a token store")
    tokenizer_json = Path(tokenizer_file).read_text(encoding="utf-8")
    encoder = TextEncoder(tokenizer_json, end_id, by_word)
    texts = docs.select(col("doc_id").cast("long"), text_or_empty().alias("text"))
    prefixes = texts.withColumn("text", substring("text", 1, _SAMPLE_CHARACTERS))
    sample = (
        bounded_sample(prefixes, "doc_id", dictionary_documents)
        .toArrow()["text"]
        .combine_chunks()
    )
    dictionary = _train_dictionary(encoder.encode(sample), dictionary_bytes, level)
    folder.write("dictionary.zdict", dictionary)

    per_worker = docs.sparkSession.sparkContext.broadcast(
        {"arguments": (tokenizer_json, end_id, by_word)}
    )
    sort_keys = ["doc_id", xxhash64("text")]
    sorted_texts = texts.repartitionByRange(*sort_keys).sortWithinPartitions(*sort_keys)
    entries = checkpoint_and_free_shuffles(
        sorted_texts.mapInArrow(
            partial(_write_frames, path, per_worker, dictionary, level),
            _INDEX_ENTRY_SCHEMA,
        )
    )
    per_worker.unpersist()
    with_exclusive_prefix_sum(
        entries, [], ["file", "offset"], col("n_tokens"), "start"
    ).write.parquet(f"{path}/index")
    manifest = {
        "id_type": encoder.id_type,
        "end_id": end_id,
        "dictionary_sha256": hashlib.sha256(dictionary).hexdigest(),
        "tokenizer_sha256": hashlib.sha256(tokenizer_json.encode()).hexdigest(),
    }
    folder.write("manifest.json", json.dumps(manifest, indent=2).encode())


def read_tokens(
    spark: SparkSession, path: str, where: Column | None = None, packed: bool = False
) -> DataFrame:
    """Read `doc_id`, `start` and `ids` for the stored documents, optionally filtering the index by `where`.

    `ids` is an array or, if `packed`, little-endian uint32 bytes. Raises an error if a frame is corrupt or the
    dictionary does not match the manifest or a frame file.
    """
    folder = Folder(path)
    manifest = json.loads(folder.read("manifest.json"))
    dictionary = folder.read("dictionary.zdict")
    if hashlib.sha256(dictionary).hexdigest() != manifest["dictionary_sha256"]:
        raise ValueError(
            f"The dictionary of {path} is not the one that its manifest names."
        )
    index = spark.read.schema(f"{_INDEX_ENTRY_SCHEMA}, start long").parquet(
        f"{path}/index"
    )
    entries = index if where is None else index.filter(where)
    # Set the partition count explicitly: the index is tiny relative to its frames, so Spark must not size tasks by it.
    sorted_entries = entries.repartitionByRange(
        get_shuffle_partitions(spark), "start"
    ).sortWithinPartitions("start")
    schema = f"doc_id long, start long, ids {'binary' if packed else 'array<long>'}"
    return sorted_entries.mapInArrow(
        partial(_read_frames, path, dictionary, manifest["id_type"], packed), schema
    )


def _train_dictionary(samples: list[bytes], size: int, level: int) -> bytes:
    """Train a dictionary capped at a tenth of the total sample size; return empty bytes if samples are too few."""
    size = min(size, sum(map(len, samples)) // 10)
    try:
        return zstandard.train_dictionary(
            size, samples, k=256, d=6, level=level, dict_id=1
        ).as_bytes()
    except zstandard.ZstdError:
        return b""


def _build_header(dictionary: bytes) -> bytes:
    return MAGIC + hashlib.sha256(dictionary).digest()


def _load_dictionary(dictionary: bytes) -> zstandard.ZstdCompressionDict | None:
    return zstandard.ZstdCompressionDict(dictionary) if dictionary else None


def _write_frames(
    path: str,
    per_worker: Broadcast,
    dictionary: bytes,
    level: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    # Workers keep broadcast values between tasks, so storing the encoder there preserves its word cache.
    if "encoder" not in per_worker.value:
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        per_worker.value["encoder"] = TextEncoder(*per_worker.value["arguments"])
    encoder = per_worker.value["encoder"]
    compressor = zstandard.ZstdCompressor(
        level, _load_dictionary(dictionary), write_checksum=True, write_dict_id=False
    )
    filename = f"frames/{TaskContext.get().partitionId():08d}-{uuid.uuid4().hex}.bin"
    stream = None
    with ExitStack() as stack:
        for batch in iter_chunks(batches, "text", _ENCODED_BYTES):
            if stream is None:
                stream = stack.enter_context(Folder(path).create(filename))
                stream.write(_build_header(dictionary))
            payloads = encoder.encode(batch["text"])
            frames = [compressor.compress(payload) for payload in payloads]
            lengths = np.array([len(frame) for frame in frames])
            offsets = stream.tell() + sizes_to_offsets(lengths)[:-1]
            stream.write(b"".join(frames))
            counts = (
                np.array([len(payload) for payload in payloads])
                // np.dtype(encoder.id_type).itemsize
            )
            files = pa.repeat(filename, len(frames))
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "n_tokens": counts,
                    "file": files,
                    "offset": offsets,
                    "length": lengths,
                }
            )


def _read_frames(
    path: str,
    dictionary: bytes,
    id_type: str,
    packed: bool,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    folder = Folder(path)
    header = _build_header(dictionary)
    decompressor = zstandard.ZstdDecompressor(_load_dictionary(dictionary))
    for entries in chain.from_iterable(map(_coalesce_reads, batches)):
        filename, bounds = entries["file"][0].as_py(), sizes_to_offsets(
            column_to_numpy(entries, "length")
        )
        with folder.open(filename) as file:
            if file.read(len(header)) != header:
                raise ValueError(
                    f"{filename} was not written with the dictionary of {path}."
                )
            frames = file.read_at(bounds[-1], entries["offset"][0].as_py())
        arrays = [
            np.frombuffer(decompressor.decompress(frames[start:end]), id_type)
            for start, end in pairwise(bounds)
        ]
        if packed:
            ids = pa.array(
                [array.astype("<u4").tobytes() for array in arrays], pa.binary()
            )
        else:
            ids = make_list_array(
                np.concatenate(arrays).astype(np.int64),
                np.array([len(array) for array in arrays]),
            )
        yield pa.record_batch(
            {"doc_id": entries["doc_id"], "start": entries["start"], "ids": ids}
        )


def _coalesce_reads(entries: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Group index rows into runs of contiguous frames that can each be fetched with one small range read."""
    offsets = column_to_numpy(entries, "offset")
    skipped_bytes = offsets - sizes_to_offsets(column_to_numpy(entries, "length"))[:-1]
    run_starts = np.flatnonzero(
        run_start_mask(
            column_to_numpy(entries, "file"), skipped_bytes, offsets // _READ_BYTES
        )
    )
    for start, end in pairwise([*run_starts, len(entries)]):
        yield entries.slice(start, end - start)
