"""Byte-pair encoding and decoding with a pretrained vocabulary, in one pass without a shuffle.

Merges are applied from a priority queue over a doubly linked list of symbols, so a word of n bytes
takes O(n log n) time in the worst case. The `tokenizers` library only supplies the Unicode
normalisation and pre-tokenisation configured in the vocabulary file.

Most words in a corpus occur repeatedly, so each task splits its texts into words, encodes each
distinct word once, and keeps the results in a bounded cache across batches.
"""

import json
import os
import re
from collections.abc import Callable, Mapping, Sequence
from functools import lru_cache
from heapq import heapify, heappop, heappush
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StringType, StructType
from tokenizers import Tokenizer

from editpulse.llm.arrays import to_list_array, counts_to_offsets
from editpulse.llm.chunks import ChunkCache, split_into_chunks
from editpulse.llm.documents import select_id_and_text
from editpulse.llm.tasks import map_batches, map_texts

Merges = Mapping[tuple[int, int], tuple[int, int]]

# A full cache uses about 80 MB per worker.
_CHUNK_CACHE_CAPACITY = 2_000_000

# Use larger batches than the default, so that more words in each batch are duplicates.
BYTES_PER_STEP = 8 << 20

# A sequence of these Latin letters is a single word that can be normalised per character.
_PLAIN_LETTERS = "".join(filter(str.isalpha, map(chr, range(0x100))))
_PLAIN_WORD = re.compile(f" ?[{_PLAIN_LETTERS}]+")

_TOMBSTONE = -1

# Byte-level vocabularies map these bytes to themselves, and the others to U+0100 onwards.
_VISIBLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
_UNICODE_TO_BYTE = {chr(byte): byte for byte in _VISIBLE_BYTES} | {
    chr(0x100 + index): byte
    for index, byte in enumerate(sorted({*range(256)} - {*_VISIBLE_BYTES}))
}


def get_vocabulary_path(name: str, directory: str | None = None) -> str:
    """Return the path of a vocabulary file in `directory`, which defaults to `$TOKENIZER_DIR`."""
    return str(Path(directory or os.environ["TOKENIZER_DIR"], name))


def merge_symbols(symbols: Sequence[int], merges: Merges) -> list[int]:
    """Apply `merges`, which map a pair of ids to its rank and merged id, lowest rank first.

    Ties are broken left to right. The heap uses lazy deletion: an entry whose symbols have changed
    since it was pushed is stale, and is skipped when popped.
    """
    end = len(symbols)
    nodes = [*symbols, _TOMBSTONE]
    prev_links = list(range(-1, end))
    next_links = list(range(1, end + 2))
    get_merge = merges.get
    candidates = enumerate(map(get_merge, zip(symbols, symbols[1:])))
    heap = [(merge, left) for left, merge in candidates if merge]
    heapify(heap)
    while heap:
        merge, left = heappop(heap)
        right = next_links[left]
        if get_merge((nodes[left], nodes[right])) is not merge:
            continue
        nodes[left], nodes[right] = merge[1], _TOMBSTONE
        prev_idx = prev_links[left]
        next_idx = next_links[right]
        next_links[left], prev_links[next_idx] = next_idx, left
        if merge := get_merge((nodes[prev_idx], nodes[left])):
            heappush(heap, (merge, prev_idx))
        if merge := get_merge((nodes[left], nodes[next_idx])):
            heappush(heap, (merge, left))
    return [symbol for symbol in nodes if symbol != _TOMBSTONE]


class Vocabulary:
    """A byte-level BPE vocabulary in `tokenizers` JSON format, with an optional end-of-word suffix.

    Tokens must not span the space before a word or a letter-to-punctuation boundary, which holds
    for the usual pre-tokeniser patterns. With `compiled`, merges are also delegated to
    `tokenizers`, which produces the same ids faster.
    """

    def __init__(self, definition: str, compiled: bool = False) -> None:
        config = json.loads(definition)
        _validate_tokenizer_config(config)
        model = config["model"]
        tokenizer = Tokenizer.from_str(definition)
        self._normalise = (
            tokenizer.normalizer.normalize_str if tokenizer.normalizer else str
        )
        self._split = tokenizer.pre_tokenizer.pre_tokenize_str
        self._compiled_merges = tokenizer.model.tokenize
        self._ids = vocab = model["vocab"]
        self._word_end = model.get("end_of_word_suffix") or ""
        pairs = (
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in model["merges"]
        )
        self._merges = {
            (vocab[left], vocab[right]): (rank, vocab[left + right])
            for rank, (left, right) in enumerate(pairs)
        }
        self._special = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }
        special_patterns = map(re.escape, sorted(self._special, key=len, reverse=True))
        self._around_special = re.compile(
            f"({'|'.join(special_patterns) or '(?!)'})"
        ).split
        self._separator = b"" if config["decoder"] else b" "
        self._spellings = self._spell_tokens(as_bytes=bool(config["decoder"]))
        self._plain_spelling = {
            ord(letter): self._words(letter)[0] for letter in _PLAIN_LETTERS
        }
        self._plain_spelling[ord(" ")] = self._words(" a")[0][:-1] or None
        self._word_ids = self._delegate_word if compiled else self._encode_word
        self._cache = ChunkCache(self._encode_chunk, _CHUNK_CACHE_CAPACITY)

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Return each text's token ids. Special tokens are recognised but never added."""
        chunks, text_offsets = split_into_chunks(
            texts, never_before="".join(self._special)
        )
        ids_per_chunk = self._cache.ids_of(chunks)
        token_offsets = counts_to_offsets(ids_per_chunk.value_lengths().to_numpy())
        return to_list_array(
            ids_per_chunk.flatten(), np.diff(token_offsets[text_offsets])
        )

    def decode(self, id_lists: pa.ListArray) -> pa.Array:
        """Decode each list of token ids to a string, skipping null and unknown ids."""
        ids = id_lists.flatten().fill_null(-1).to_numpy()
        token_bytes = self._spellings.take(
            np.clip(ids, -1, len(self._spellings) - 2) + 1
        )
        is_known = token_bytes.is_valid().to_numpy(zero_copy_only=False)
        offsets = counts_to_offsets(id_lists.value_lengths().fill_null(0).to_numpy())
        tokens = to_list_array(
            token_bytes.drop_null(), np.diff(counts_to_offsets(is_known)[offsets])
        )
        joined = pc.binary_join(tokens, pa.scalar(self._separator)).to_pylist()
        return pa.array([text.decode(errors="replace") for text in joined], pa.string())

    def _encode_chunk(self, chunk: str) -> list[int]:
        if _PLAIN_WORD.fullmatch(chunk):
            return self._word_ids(chunk.translate(self._plain_spelling))
        ids = []
        for part in self._around_special(chunk):
            if part in self._special:
                ids.append(self._special[part])
            else:
                ids += (
                    token_id
                    for word in self._words(part)
                    for token_id in self._word_ids(word)
                )
        return ids

    def _words(self, text: str) -> list[str]:
        return [word for word, _ in self._split(self._normalise(text))]

    def _encode_word(self, word: str) -> list[int]:
        symbols = [
            *map(self._ids.__getitem__, word[:-1]),
            self._ids[word[-1] + self._word_end],
        ]
        return merge_symbols(symbols, self._merges)

    def _delegate_word(self, word: str) -> list[int]:
        return [token.id for token in self._compiled_merges(word)]

    def _spell_tokens(self, as_bytes: bool) -> pa.Array:
        """Build the id-to-bytes lookup table, with a null sentinel at each end."""
        id_to_bytes = {
            token_id: (
                bytes(map(_UNICODE_TO_BYTE.get, token)) if as_bytes else token.encode()
            )
            for token, token_id in self._ids.items()
            if token not in self._special
        } | {token_id: token.encode() for token, token_id in self._special.items()}
        return pa.array(
            map(id_to_bytes.get, range(-1, max(id_to_bytes) + 2)), pa.binary()
        )


def _validate_tokenizer_config(config: dict) -> None:
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    last_pre_tokenizer = pre_tokenizer.get("pretokenizers", [pre_tokenizer])[-1]
    model_options = (
        "dropout",
        "continuing_subword_prefix",
        "byte_fallback",
        "ignore_merges",
    )
    token_options = ("single_word", "lstrip", "rstrip", "normalized")
    if (
        model["type"] != "BPE"
        or last_pre_tokenizer.get("type") != "ByteLevel"
        or last_pre_tokenizer.get("add_prefix_space")
        or (config["decoder"] and config["decoder"]["type"] != "ByteLevel")
        or any(map(model.get, model_options))
        or any(any(map(token.get, token_options)) for token in config["added_tokens"])
        or not all(
            re.fullmatch(r"[<\[]\S*", token["content"])
            for token in config["added_tokens"]
        )
    ):
        raise ValueError("only plain byte-level BPE vocabularies are supported")


@lru_cache(maxsize=1)
def _load_vocabulary(definition: str, compiled: bool) -> Vocabulary:
    return Vocabulary(definition, compiled)


def broadcast_vocabulary(
    spark: SparkSession, path: str, compiled: bool = False
) -> Callable[[], Vocabulary]:
    """Broadcast a vocabulary file and return a function that loads it inside a task."""
    definition = Path(path).read_text(encoding="utf-8")
    _validate_tokenizer_config(json.loads(definition))
    broadcast = spark.sparkContext.broadcast(definition)
    return lambda: _load_vocabulary(broadcast.value, compiled)


def encode(
    docs: DataFrame,
    vocabulary_file: str,
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
    with_decoded: bool = False,
) -> DataFrame:
    """Return each row's id and `token_ids`, plus the `decoded` text if `with_decoded` is set.

    Null or empty text yields no tokens and decodes to an empty string. Null ids and duplicate rows
    are preserved, other columns are ignored, and empty input produces no rows.
    """
    get_vocabulary = broadcast_vocabulary(docs.sparkSession, vocabulary_file)

    def encode_batch(texts: pa.Array) -> list[pa.Array]:
        ids = get_vocabulary().encode(texts)
        return [ids, get_vocabulary().decode(ids)] if with_decoded else [ids]

    schema = (
        "token_ids array<int>, decoded string"
        if with_decoded
        else "token_ids array<int>"
    )
    texts = select_id_and_text(docs, id_column, text_column)
    return map_texts(texts, encode_batch, schema, BYTES_PER_STEP).withColumnRenamed(
        "id", id_column
    )


def decode(
    encoded: DataFrame,
    vocabulary_file: str,
    *,
    id_column: str = "doc_id",
    ids_column: str = "token_ids",
) -> DataFrame:
    """Return each row's id and the `decoded` text of its token ids.

    A vocabulary with a byte-level decoder restores the original text. Without a decoder, token
    strings are joined by spaces. Null lists are treated as empty; null and unknown ids are skipped.
    """
    get_vocabulary = broadcast_vocabulary(encoded.sparkSession, vocabulary_file)
    df = encoded.select(col(id_column).alias("id"), col(ids_column).alias("ids"))

    def decode_batch(batch: pa.RecordBatch):
        yield batch["id"], get_vocabulary().decode(batch["ids"])

    schema = StructType([df.schema["id"]]).add("decoded", StringType())
    return map_batches(df, decode_batch, schema).withColumnRenamed("id", id_column)
