"""Tokenize documents and split the token ids into chunks that fit a training sequence."""

import json
import os
from collections.abc import Iterable, Iterator
from itertools import islice
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tallyfold.llm.words import SPACE, iter_text_slices

# Number of text slices that share a word dictionary. Each distinct word in it is tokenized once.
SLICES_PER_VOCABULARY = 24
WORDS_PER_CALL = 256
# UTF-8 lead bytes of the two-byte and three-byte Unicode whitespace characters.
TWO_BYTE_SPACES = (0xC2,)
THREE_BYTE_SPACES = (0xE1, 0xE2, 0xE3)


def tokenize_and_chunk(
    docs: DataFrame, tokenizer_file: str, max_length: int = 2048, eos_id: int = 0
) -> DataFrame:
    """Tokenize each full ``text``, append ``eos_id``, and return one row per chunk of at most ``max_length`` tokens.

    Only longer documents are split, and only the first chunk may be partial. Each row has the ``doc_id``, chunk index
    (``piece``), token offset (``start``), ``length``, and token ``ids`` packed as little-endian 32-bit integers.
    Null or empty text produces only the EOS token. Duplicate rows and null ids are processed normally, and other
    columns are ignored. ``tokenizer_file`` is a Hugging Face ``tokenizers`` JSON file on the submitting machine.
    """
    if max_length < 1:
        raise ValueError("A sequence must hold at least one token.")
    tokenizer_json = Path(tokenizer_file).read_text(encoding="utf-8")
    encode = (
        _encode_by_words
        if _splits_at_spaces(json.loads(tokenizer_json))
        else _encode_full_texts
    )

    def tokenize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Each task has one core, so extra threads would only increase memory usage.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = Tokenizer.from_str(tokenizer_json)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        for batch in batches:
            offset = 0
            for encoded_docs in encode(tokenizer, iter_text_slices(batch["text"])):
                yield _chunk_tokens(
                    batch["doc_id"][offset:], encoded_docs, max_length, eos_id
                )
                offset += len(encoded_docs)

    id_type = docs.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {id_type}, piece int, start bigint, length bigint, ids binary"
    return docs.select("doc_id", F.make_valid_utf8("text").alias("text")).mapInArrow(
        tokenize, schema
    )


def _chunk_tokens(
    doc_ids: pa.Array, encoded_docs: Iterable[np.ndarray], max_length: int, eos_id: int
) -> pa.RecordBatch:
    rows = []
    for doc_index, tokens in enumerate(encoded_docs):
        ids = np.append(tokens, eos_id).astype("<u4")
        ends = range((len(ids) - 1) % max_length + 1, len(ids) + 1, max_length)
        for chunk_index, (start, end) in enumerate(zip([0, *ends], ends)):
            rows.append(
                (doc_index, chunk_index, start, end - start, ids[start:end].tobytes())
            )
    fields = {
        "index": pa.int64(),
        "piece": pa.int32(),
        "start": pa.int64(),
        "length": pa.int64(),
        "ids": pa.binary(),
    }
    chunks = pa.RecordBatch.from_struct_array(pa.array(rows, pa.struct(fields)))
    return chunks.set_column(0, "doc_id", doc_ids.take(chunks["index"]))


def _splits_at_spaces(config: dict) -> bool:
    """Return whether the tokenizer is plain byte-level BPE, where no token spans a word and the following space."""
    pre_tokenizer = config.get("pre_tokenizer") or {}
    return (
        {"type": "ByteLevel", "use_regex": True, "add_prefix_space": False}.items()
        <= pre_tokenizer.items()
        and not config.get("normalizer")
        and all(
            token["content"].isascii()
            and " " not in token["content"]
            and not token["lstrip"]
            and not token["rstrip"]
            for token in config.get("added_tokens", ())
        )
    )


def _encode_full_texts(
    tokenizer: Tokenizer, slices: Iterator[list[bytes]]
) -> Iterator[list[np.ndarray]]:
    """Encode each text in full, yielding one list of token id arrays per slice."""
    return ([_encode(tokenizer, text) for text in texts] for texts in slices)


def _encode_by_words(
    tokenizer: Tokenizer, slices: Iterator[list[bytes]]
) -> Iterator[list[np.ndarray]]:
    """Yield the same ids as ``_encode_full_texts``, several times faster, by tokenizing each distinct word once."""
    # A byte-level token has one character per byte.
    token_lengths = np.array(
        [
            len(tokenizer.id_to_token(token_id))
            for token_id in range(tokenizer.get_vocab_size())
        ],
        np.int32,
    )
    while slice_group := list(map(_pretokenize, islice(slices, SLICES_PER_VOCABULARY))):
        vocabulary = (
            pa.chunked_array([words.dictionary for words, _ in slice_group])
            .combine_chunks()
            .dictionary_encode()
        )
        ids_by_word = _encode_words(tokenizer, vocabulary.dictionary, token_lengths)
        offset = 0
        for words, text_offsets in slice_group:
            slice_tokens = ids_by_word.take(
                vocabulary.indices[offset:].take(words.indices)
            )
            yield np.split(
                slice_tokens.values.to_numpy(),
                slice_tokens.offsets.to_numpy()[text_offsets[1:-1]],
            )
            offset += len(words.dictionary)
        del slice_group, vocabulary, ids_by_word
        # Python workers are long-lived and compete with the executor JVM for memory, so return freed memory to the OS.
        pa.default_memory_pool().release_unused()


def _pretokenize(texts: list[bytes]) -> tuple[pa.DictionaryArray, np.ndarray]:
    """Split texts before each space that follows a word. Return the words and the index of each text's first word."""
    data = np.frombuffer(b"".join(texts), np.uint8)
    text_starts = np.cumsum([0, *map(len, texts)])
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = (data[1:] == SPACE) & _word_end_mask(data)[:-1]
    is_boundary[text_starts] = True
    offsets = np.flatnonzero(is_boundary).astype(np.int32)
    words = pa.StringArray.from_buffers(
        len(offsets) - 1, pa.py_buffer(offsets), pa.py_buffer(data)
    )
    return words.dictionary_encode(), np.searchsorted(offsets, text_starts)


def _encode_words(
    tokenizer: Tokenizer, words: pa.StringArray, token_lengths: np.ndarray
) -> pa.ListArray:
    """Return each word's token ids. Words are encoded in batches, then separated using the tokens' byte lengths."""
    if not len(words):
        return pa.array([], pa.list_(pa.uint32()))
    starts = np.frombuffer(words.buffers()[1], np.int32, len(words) + 1)
    data = np.frombuffer(words.buffers()[2], np.uint8, starts[-1])
    is_batch_start = (data[starts[:-1]] != SPACE) | ~_word_end_mask(data)[
        starts[:-1] - 1
    ]
    is_batch_start[::WORDS_PER_CALL] = True
    ids = np.concatenate(
        [
            _encode(tokenizer, batch.tobytes())
            for batch in np.split(data, starts[:-1][is_batch_start])
        ]
    )
    token_ends = np.cumsum(token_lengths[ids], dtype=np.int32)
    return pa.ListArray.from_arrays(
        np.searchsorted(token_ends, starts, side="right"), ids
    )


def _encode(tokenizer: Tokenizer, text: bytes) -> np.ndarray:
    return np.array(
        tokenizer.encode_batch_fast([text.decode()], add_special_tokens=False)[0].ids,
        np.uint32,
    )


def _word_end_mask(data: np.ndarray) -> np.ndarray:
    """Flag characters that are guaranteed not to be whitespace. The mask is only valid at a character's last byte."""
    is_non_space = data > SPACE
    for offset, lead_bytes in enumerate((TWO_BYTE_SPACES, THREE_BYTE_SPACES), 1):
        for lead_byte in lead_bytes:
            is_non_space[offset:] &= data[:-offset] != lead_byte
    return is_non_space
