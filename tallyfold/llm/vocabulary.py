"""Store each language's frequent terms as finite-state transducers, and count corpus terms by ordinal.

A term is a run of ASCII letters and non-ASCII characters, with A to Z lowercased. Its key is the term prefixed with its
language, so one sorted vocabulary covers all languages, and ordinals follow UTF-8 order within each. The vocabulary is
partitioned into a bounded number of ranges, whose transducers are built in parallel.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyfold.functions.arrays import constant_array, search_sorted
from tallyfold.llm.columns import null_to_empty
from tallyfold.llm.transducer import ABSENT, TRANSDUCER_SCHEMA, Transducer
from tallyfold.llm.words import Words, iter_text_slices
from tallyfold.operators.core.groups import repartition_for_compute, shuffle_partitions
from tallyfold.operators.core.joins import broadcast_object, max_broadcast_bytes
from tallyfold.workspace import materialize, release_scratch_tables

NON_LETTER_BYTES = bytes(byte for byte in range(128) if not chr(byte).isalpha())
# Terms are deduplicated within this many bytes of text, so repeated occurrences are processed together.
COUNT_BUFFER_BYTES = 8 * 2**20
RANGE_BYTES = 2**20
MIN_RANGE_TERMS = 1024
MAX_RANGES = 4096
PROBES_PER_RANGE = 16
ARC_BYTES = 17
# Minimum replication factor for a vocabulary that is not broadcast, so that no range bottlenecks on a single task.
MIN_COPIES = 8
# A source's counts are shuffled as arrays, each covering a block of this many ordinals.
BLOCK_ORDINALS = 2**14
BLOCK_SCHEMA = "lang string, source string, block long, ordinal_list array<long>, count_list array<long>"


@dataclass(frozen=True)
class VocabularyRanges:
    """A vocabulary's range partitioning: the start key of each range but the first, and the first ordinal of each."""

    cuts: list[bytes]
    bases: list[int]

    def numbers_of(self, keys: pa.Array) -> np.ndarray:
        """Return the range ID of each key."""
        order = pc.sort_indices(
            pa.concat_arrays([pa.array(self.cuts, keys.type), keys])
        ).to_numpy()
        range_ids = np.empty(len(order), np.int32)
        range_ids[order] = (order < len(self.cuts)).cumsum()
        return range_ids[len(self.cuts) :]


@dataclass(frozen=True)
class Vocabulary:
    """Materialized ``transducers``, one per ``range``, with each language's ``n_terms`` in ``sizes``."""

    transducers: DataFrame
    ranges: VocabularyRanges
    sizes: DataFrame

    @classmethod
    def build(cls, docs: DataFrame, min_docs: int = 10) -> "Vocabulary":
        """Build from terms in at least ``min_docs`` rows of their ``lang``. A null ``text`` or ``lang`` counts as empty."""
        doc_counts = _labelled_texts(docs, "lang").mapInArrow(
            _document_counts, "key binary, n_docs long"
        )
        frequent = (
            doc_counts.groupBy("key")
            .agg(F.sum("n_docs").alias("n_docs"))
            .filter(F.col("n_docs") >= min_docs)
        )
        keys = materialize(frequent.select("key"))
        lang = (
            F.unhex(F.substring_index(F.col("key").cast("string"), " ", 1))
            .cast("string")
            .alias("lang")
        )
        sizes = materialize(keys.groupBy(lang).agg(F.count("*").alias("n_terms")))
        ranges = VocabularyRanges(_sample_range_boundaries(keys), [])

        @F.arrow_udf("int")
        def get_range_ids(key_batch: pa.Array) -> pa.Array:
            return pa.array(ranges.numbers_of(key_batch))

        def build_transducer(group: pa.Table) -> pa.Table:
            transducer = Transducer.build(sorted(group["key"].to_pylist()))
            return pa.table(
                {
                    "range": group["range"][:1],
                    "n_terms": [len(group)],
                    **transducer.as_row(),
                }
            )

        by_range = repartition_for_compute(
            keys.withColumn("range", get_range_ids("key")), "range"
        ).groupBy("range")
        transducers = materialize(
            by_range.applyInArrow(
                build_transducer, f"range int, n_terms long, {TRANSDUCER_SCHEMA}"
            )
        )
        release_scratch_tables(keys)
        range_sizes = dict(transducers.select("range", "n_terms").collect())
        bases = np.cumsum(
            [0, *(range_sizes.get(range_id, 0) for range_id in range(len(ranges.cuts)))]
        ).tolist()
        return cls(transducers, VocabularyRanges(ranges.cuts, bases), sizes)

    def count(self, docs: DataFrame) -> DataFrame:
        """Return the ``count`` of each term ``ordinal`` by ``lang`` and ``source``.

        Texts are streamed through the transducers, which are broadcast if small enough. Otherwise the terms are
        shuffled by range.
        """
        n_bytes = ARC_BYTES * (
            self.transducers.agg(F.sum(F.size("arcs"))).first()[0] or 0
        )
        count_terms = (
            self._count_in_place
            if n_bytes <= max_broadcast_bytes(docs.sparkSession)
            else self._count_by_range
        )
        blocks = repartition_for_compute(
            count_terms(_labelled_texts(docs, "lang", "source")),
            "lang",
            "source",
            "block",
        )
        schema = "lang string, source string, ordinal long, count long"
        return blocks.groupBy("lang", "source", "block").applyInArrow(
            _sum_block_counts, schema
        )

    def spell(self, ordinals: DataFrame) -> DataFrame:
        """Decode each distinct ``ordinal`` to its ``term``."""
        bases = self.ranges.bases

        def decode_range(requested: pa.Table, transducer_table: pa.Table) -> pa.Table:
            transducer = Transducer.of_row(transducer_table, 0)
            base = bases[transducer_table["range"][0].as_py()]
            keys = [
                transducer.term(ordinal - base)
                for ordinal in requested["ordinal"].to_pylist()
            ]
            return pa.table(
                {"ordinal": requested["ordinal"], "key": pa.array(keys, pa.binary())}
            )

        range_id = (
            search_sorted(constant_array(bases, "long"), F.col("ordinal"), len(bases))
            - 1
        )
        by_range = (
            ordinals.select("ordinal")
            .distinct()
            .withColumn("range", range_id)
            .groupBy("range")
        )
        keys = by_range.cogroup(self.transducers.groupBy("range")).applyInArrow(
            decode_range, "ordinal long, key binary"
        )
        return keys.select(
            "ordinal",
            F.substring_index(F.col("key").cast("string"), " ", -1).alias("term"),
        )

    def _count_in_place(self, texts: DataFrame) -> DataFrame:
        table = self.transducers.toArrow()
        ranges = self.ranges
        by_range = {
            range_id: Transducer.of_row(table, i)
            for i, range_id in enumerate(table["range"].to_pylist())
        }
        broadcast = broadcast_object(texts.sparkSession, by_range)

        def count_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for terms in _Terms.of(batches):
                ordinals = np.full(len(terms.keys), ABSENT)
                for range_id, indices in _group_indices_by_value(
                    ranges.numbers_of(terms.keys)
                ):
                    if range_id in broadcast.value:
                        ordinals[indices] = _lookup_ordinals(
                            broadcast.value[range_id],
                            ranges.bases[range_id],
                            terms.keys.take(indices),
                        )
                counts, indices = terms.tally(ordinals != ABSENT)
                yield from _group_into_blocks(counts, ordinals[indices])

        return texts.mapInArrow(count_partition, BLOCK_SCHEMA)

    def _count_by_range(self, texts: DataFrame) -> DataFrame:
        ranges = self.ranges

        def serialize_by_range(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for terms in _Terms.of(batches):
                counts, key_indices = terms.tally(np.ones(len(terms.keys), bool))
                entries = counts.append_column("key", terms.keys.take(key_indices))
                for range_id, indices in _group_indices_by_value(
                    ranges.numbers_of(terms.keys)[key_indices]
                ):
                    yield pa.record_batch(
                        {
                            "range": np.array([range_id], np.int32),
                            "parcel": [_serialize_counts(entries.take(indices))],
                        }
                    )

        def count_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for i, (range_id, payload) in enumerate(
                    zip(batch["range"].to_pylist(), batch["parcel"])
                ):
                    if not payload.is_valid:
                        transducer = Transducer.of_row(batch, i)
                        continue
                    counts, keys = _deserialize_counts(payload.as_py())
                    ordinals = _lookup_ordinals(
                        transducer, ranges.bases[range_id], keys.dictionary
                    )[keys.indices.to_numpy()]
                    yield from _group_into_blocks(
                        counts.filter(ordinals != ABSENT), ordinals[ordinals != ABSENT]
                    )

        n_replicas = max(
            MIN_COPIES, shuffle_partitions(texts.sparkSession) // len(ranges.bases)
        )
        payloads = texts.mapInArrow(serialize_by_range, "range int, parcel binary")
        replicas = self.transducers.withColumn(
            "copy", F.explode(F.sequence(F.lit(0), F.lit(n_replicas - 1)))
        )
        combined = payloads.withColumn(
            "copy", F.pmod(F.hash("parcel"), n_replicas)
        ).unionByName(replicas, allowMissingColumns=True)
        # Sort each transducer directly before its payloads, so a task only holds one transducer at a time.
        sorted_df = repartition_for_compute(
            combined, "range", "copy"
        ).sortWithinPartitions("range", F.col("parcel").isNotNull())
        return sorted_df.mapInArrow(count_partition, BLOCK_SCHEMA)


class _Terms:
    """Dictionary-encoded terms of a batch of ``rows``: distinct ``keys``, and each occurrence's row and key index."""

    def __init__(self, rows: pa.RecordBatch, texts: list[bytes]):
        words = Words.of(texts, NON_LETTER_BYTES, lower=True)
        langs = rows["lang"].dictionary_encode()
        self.rows = rows
        self.owners = np.repeat(np.arange(len(texts)), words.counts)
        encoded_words = words.spellings()
        pairs = (
            encoded_words.indices.to_numpy().astype(np.int64) * len(texts)
            + langs.indices.to_numpy()[self.owners]
        )
        pairs = pa.array(pairs).dictionary_encode()
        term_ids, lang_ids = np.divmod(pairs.dictionary.to_numpy(), len(texts))
        prefixes = pa.array(
            [
                lang.hex().encode()
                for lang in langs.dictionary.cast(pa.binary()).to_pylist()
            ]
        )
        key_parts = prefixes.take(lang_ids), encoded_words.dictionary.cast(
            pa.binary()
        ).take(term_ids)
        self.keys = pc.binary_join_element_wise(*key_parts, b" ")
        self.places = pairs.indices.to_numpy()

    @classmethod
    def of(cls, batches: Iterator[pa.RecordBatch]) -> Iterator["_Terms"]:
        """Tokenize the batches, yielding the terms of one slice of texts at a time."""
        for rows in batches:
            for texts in iter_text_slices(rows["text"], COUNT_BUFFER_BYTES):
                yield cls(rows[: len(texts)], texts)
                rows = rows[len(texts) :]

    def distinct(self, labels: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the key index, label and count of each distinct (key, label) pair. Each row's label is a row index."""
        pairs, counts = np.unique(
            self.places.astype(np.int64) * len(labels) + labels[self.owners],
            return_counts=True,
        )
        return *np.divmod(pairs, len(labels)), counts

    def tally(self, key_mask: np.ndarray) -> tuple[pa.RecordBatch, np.ndarray]:
        """Return the ``count`` by ``lang`` and ``source`` of each key selected by ``key_mask``, and the key indices."""
        groups = self.rows.select(["lang", "source"])
        first_rows = {}
        group_keys = zip(
            *(column.cast(pa.binary()).to_pylist() for column in groups.columns)
        )
        key_indices, row_indices, counts = self.distinct(
            np.array(
                [first_rows.setdefault(key, i) for i, key in enumerate(group_keys)]
            )
        )
        selected = key_mask[key_indices]
        return (
            groups.take(row_indices[selected]).append_column("count", counts[selected]),
            key_indices[selected],
        )


def _labelled_texts(docs: DataFrame, *labels: str) -> DataFrame:
    return docs.select(*[null_to_empty(name).alias(name) for name in ("text", *labels)])


def _document_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for terms in _Terms.of(batches):
        yield pa.record_batch(
            {
                "key": terms.keys,
                "n_docs": np.bincount(terms.distinct(np.arange(len(terms.rows)))[0]),
            }
        )


def _serialize_counts(entries: pa.RecordBatch) -> bytes:
    """Serialize counts by ``lang``, ``source`` and ``key`` to a compressed, dictionary-encoded Arrow IPC stream."""
    encoded = {
        name: entries[name].dictionary_encode() for name in ("lang", "source", "key")
    }
    encoded = pa.record_batch(encoded | {"count": entries["count"]})
    sink = pa.BufferOutputStream()
    options = pa.ipc.IpcWriteOptions(compression="zstd", use_threads=False)
    with pa.ipc.new_stream(sink, encoded.schema, options=options) as stream:
        stream.write(encoded)
    return sink.getvalue().to_pybytes()


def _deserialize_counts(parcel: bytes) -> tuple[pa.RecordBatch, pa.DictionaryArray]:
    """Deserialize the output of ``_serialize_counts``, returning the counts and their keys separately."""
    encoded = pa.ipc.open_stream(parcel).read_next_batch()
    labels = {name: encoded[name].dictionary_decode() for name in ("lang", "source")}
    return pa.record_batch(labels | {"count": encoded["count"]}), encoded["key"]


def _group_into_blocks(
    counts: pa.RecordBatch, ordinals: np.ndarray
) -> list[pa.RecordBatch]:
    table = pa.table(
        counts.append_column("ordinal", ordinals).append_column(
            "block", ordinals // BLOCK_ORDINALS
        )
    )
    blocks = table.group_by(["lang", "source", "block"], use_threads=False)
    return blocks.aggregate([("ordinal", "list"), ("count", "list")]).to_batches()


def _sum_block_counts(
    key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Sum the counts of one (lang, source, block) group incrementally, batch by batch."""
    sums = np.zeros(BLOCK_ORDINALS, np.int64)
    base = key[2].as_py() * BLOCK_ORDINALS
    for batch in batches:
        np.add.at(
            sums,
            batch["ordinal_list"].flatten().to_numpy() - base,
            batch["count_list"].flatten().to_numpy(),
        )
    nonzero = np.flatnonzero(sums)
    group_cols = {
        "lang": pa.repeat(key[0], len(nonzero)),
        "source": pa.repeat(key[1], len(nonzero)),
    }
    yield pa.record_batch(
        group_cols | {"ordinal": base + nonzero, "count": sums[nonzero]}
    )


def _sample_range_boundaries(keys: DataFrame) -> list[bytes]:
    """Pick boundaries of roughly equal ranges from a bounded sample of the materialized keys.

    The choice of boundaries does not affect the ordinals.
    """
    n_terms, n_bytes = keys.agg(F.count("*"), F.sum(F.length("key"))).first()
    parallelism = min(shuffle_partitions(keys.sparkSession), n_terms // MIN_RANGE_TERMS)
    n_ranges = min(
        max(math.ceil((n_bytes or 1) / RANGE_BYTES), parallelism), MAX_RANGES
    )
    samples = sorted(
        bytes(row.key)
        for row in keys.orderBy(F.xxhash64("key")).take(n_ranges * PROBES_PER_RANGE)
    )
    return samples[PROBES_PER_RANGE::PROBES_PER_RANGE]


def _group_indices_by_value(values: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    order = values.argsort(kind="stable")
    unique_values, starts = np.unique(values[order], return_index=True)
    return zip(unique_values.tolist(), np.split(order, starts[1:]))


def _lookup_ordinals(transducer: Transducer, base: int, keys: pa.Array) -> np.ndarray:
    local_ordinals = transducer.ordinals(keys)
    return np.where(local_ordinals == ABSENT, ABSENT, base + local_ordinals)
